"""Column expressions over ``snapshot_rows`` for product-level business rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogwatch.functions.text import contains_any, first_non_empty

# Substrings of the link, category or name that indicate a product's gender, in order of precedence.
GENDER_MARKERS = {
    "mujer": ("/mujer", "/woman", " mujer "),
    "hombre": ("/hombre", "/man", " hombre "),
}

# Availability values that mean a product is out of stock.
OUT_OF_STOCK = ("OutOfStock", "out_of_stock")


def product_key() -> Column:
    """Return the product's key within a snapshot: its ID, falling back to its link, or null if it has neither."""
    return first_non_empty("product_id", "enlace")


def infer_gender() -> Column:
    """Infer gender from the link, category and name; null if no marker matches."""
    search_text = F.expr(
        "lower(concat_ws(' ', nvl(enlace, ''), nvl(category, ''), nvl(name, '')))"
    )
    return F.coalesce(
        *(
            F.when(contains_any(search_text, markers), gender)
            for gender, markers in GENDER_MARKERS.items()
        )
    )


def is_out_of_stock() -> Column:
    """Check whether the product is out of stock. Never null: unknown availability counts as in stock."""
    return F.coalesce(F.col("availability").isin(*OUT_OF_STOCK), F.lit(False))


def regular_price() -> Column:
    """Return the undiscounted price: the list price if positive, otherwise the sale price if positive."""
    return F.expr(
        "CASE WHEN list_price > 0 THEN list_price WHEN sale_price > 0 THEN sale_price END"
    )
