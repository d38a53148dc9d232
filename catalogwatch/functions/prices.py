"""Price parsing, discount calculation and price change detection.

Monetary values are doubles throughout, because the stored history uses doubles and the one-cent
tolerance is defined on them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogwatch.functions.text import ColumnOrName, as_column, first_non_empty

ONE_CENT = 0.01
DEFAULT_CURRENCY = "MXN"

# Percentage thresholds for big discounts, report highlighting and report bands.
BIG_DISCOUNT = 51.0
HIGHLIGHT_DISCOUNT = 60.0
DISCOUNT_BANDS = (70, 60, 50, 30)

_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A number with a leading dollar sign, or with a trailing one that does not belong to the next number.
_AMOUNT_PATTERN = r"\$\h?[0-9][0-9.,]*+|(?<![0-9.,])[0-9][0-9.,]*+\h?\$(?!\h?[0-9][0-9.,]*+(?!\h?[$%]))"
# The last separator is the decimal separator, unless the number is an integer grouped by thousands.
_NON_FINAL_SEPARATOR_PATTERN = r"[.,](?=.*[.,])"
_GROUPED_INTEGER_PATTERN = r"^[1-9][0-9]{0,2}([.,])[0-9]{3}(\1[0-9]{3})*+$"


def parse_price(text: ColumnOrName) -> Column:
    """Parse a displayed price by keeping only digits and dots, e.g. ``$1,299.00`` becomes 1299.

    Commas are treated as thousands separators, so prices with a decimal comma are parsed incorrectly.
    """
    return F.regexp_replace(text, "[^0-9.]+", "").try_cast("double")


def amounts_in(text: ColumnOrName) -> Column:
    """Extract all monetary amounts from free text, in order. ``$1,299.00`` and ``1.299,00 $`` both yield 1299."""

    def normalize_separators(number: Column) -> Column:
        with_decimals = F.translate(
            F.regexp_replace(number, _NON_FINAL_SEPARATOR_PATTERN, ""), ",", "."
        )
        return F.when(
            number.rlike(_GROUPED_INTEGER_PATTERN), F.translate(number, ".,", "")
        ).otherwise(with_decimals)

    raw_amounts = F.regexp_extract_all(text, F.lit(_AMOUNT_PATTERN), 0)
    numbers = F.transform(
        raw_amounts, lambda amount: F.regexp_extract(amount, "[0-9]([0-9.,]*[0-9])?", 0)
    )
    return F.transform(numbers, normalize_separators).cast("array<double>")


def parse_displayed_price(content: ColumnOrName, display_text: ColumnOrName) -> Column:
    """Parse a price element's machine-readable content, or its visible text if the content is null or empty."""
    return parse_price(first_non_empty(content, display_text))


def to_number(text: ColumnOrName) -> Column:
    """Cast a plain decimal string to double; null for values such as ``N/A`` and ``NaN``."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def round_to_hundredths(value: ColumnOrName) -> Column:
    """Round half-even to two decimals based on the exact binary value, matching Python's ``round``.

    ``bround`` uses the shortest decimal representation, so it rounds 2.675 to 2.68 even though the
    stored value is slightly lower. Here, apparent ties are broken by the floating-point error of
    multiplying by 100, which ``64x - 100x + 32x + 4x`` computes exactly.
    """
    value = as_column(value)
    scaled = value * 100
    rounding_error = value * 64 - scaled + value * 32 + value * 4
    tie_breaker = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(rounding_error) / 4
    ).otherwise(0)
    return F.rint(scaled + tie_breaker) / 100


def discount(list_price: ColumnOrName, sale_price: ColumnOrName) -> Column:
    """Compute the discount percentage; null unless the sale price is below the list price."""
    list_price = as_column(list_price)
    sale_price = as_column(sale_price)
    percent = (1 - F.try_divide(sale_price, list_price)) * 100
    return F.when(sale_price < list_price, round_to_hundredths(percent))


def signed_discount(list_price: ColumnOrName, sale_price: ColumnOrName) -> Column:
    """Compute the discount percentage; zero or negative if the price is not reduced."""
    list_price = as_column(list_price)
    sale_price = as_column(sale_price)
    percent = F.try_divide(list_price - sale_price, list_price) * 100
    return F.when(list_price > 0, round_to_hundredths(percent))


def discount_band(discount_pct: ColumnOrName) -> Column:
    """Return the highest report band the discount reaches, or null if it is below all bands."""
    discount_pct = as_column(discount_pct)
    return F.coalesce(*(F.when(discount_pct >= band, band) for band in DISCOUNT_BANDS))


def is_highlighted(
    discount_pct: ColumnOrName, threshold: float = HIGHLIGHT_DISCOUNT
) -> Column:
    """Check whether the discount meets the threshold for highlighting in reports; false for null."""
    return F.coalesce(as_column(discount_pct) >= threshold, F.lit(False))


def moved(old: Column, new: Column, tolerance: float = ONE_CENT) -> Column:
    """Check whether both values are non-null and differ by more than ``tolerance``. Never null."""
    return F.coalesce(F.abs(new - old) > tolerance, F.lit(False))


def moved_or_toggled(old: Column, new: Column, tolerance: float = ONE_CENT) -> Column:
    """Like :func:`moved`, but also true when a value changes to or from null."""
    return (old.isNull() != new.isNull()) | moved(old, new, tolerance)
