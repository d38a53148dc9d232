"""Parse the analytics JSON that shops attach to product tiles. Each payload is parsed once, into a VARIANT."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogwatch.functions.text import ColumnOrName, as_column, bind_once

# Fields of an analytics product object. All are read as strings, since numbers may be quoted or unquoted.
PRODUCT_FIELDS = (
    "id",
    "name",
    "brand",
    "category",
    "department",
    "departmentName",
    "departmentID",
    "price",
    "metric1",
    "priceCurrency",
    "availability",
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload(
    text: ColumnOrName, fields: Sequence[str] = PRODUCT_FIELDS, or_self: bool = False
) -> Column:
    """Parse a payload into a struct with a nullable ``product``; null unless the text is one strictly valid JSON value.

    Only the requested ``fields`` are converted. With ``or_self``, the root object is used if there is no ``product``
    key. Spark ignores trailing content after a JSON value, so the text is wrapped in an array with its own hash as a
    sentinel. The sentinel is the second element only if the text is exactly one complete value.
    """
    text = as_column(text)
    schema = f"struct<{', '.join(f'{field}: string' for field in fields)}>"
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))

    def from_variant(parsed: Column) -> Column:
        product = F.try_variant_get(parsed, "$[0].product", schema)
        if or_self:
            is_product_missing = F.try_variant_get(
                parsed, "$[0].product", "variant"
            ).isNull()
            product = F.when(
                is_product_missing, F.try_variant_get(parsed, "$[0]", schema)
            ).otherwise(product)
        return F.when(
            F.try_variant_get(parsed, "$[1]", "string") == sentinel,
            F.struct(product.alias("product")),
        )

    # JSON allows duplicate keys (the last value is used) but VARIANT rejects them, so fall back to from_json.
    product = F.from_json(text, f"product {schema}")["product"]
    if or_self:
        product = F.when(F.array_contains(F.json_object_keys(text), "product"), product)
        product = product.otherwise(F.from_json(text, schema))
    may_have_keys = text.contains('"') & F.right(
        F.btrim(text, F.lit(" \t\r\n")), F.lit(1)
    ).isin("}", "]")
    is_valid_json = may_have_keys & (
        F.get(F.from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel
    )
    duplicate_key_fallback = F.when(is_valid_json, F.struct(product.alias("product")))
    return F.when(
        text != "",
        F.coalesce(
            bind_once(F.try_parse_json(wrapped_json), from_variant),
            duplicate_key_fallback,
        ),
    )


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is a single strictly valid JSON value; false for null."""
    return parse_payload(text, ["id"]).isNotNull()


def parse_analytics_product(
    text: ColumnOrName, fields: Sequence[str] = PRODUCT_FIELDS
) -> Column:
    """Parse an analytics payload's ``product`` object into a struct; null if missing or malformed."""
    return parse_payload(text, fields)["product"]


def parse_analytics_product_or_root(
    text: ColumnOrName, fields: Sequence[str] = PRODUCT_FIELDS
) -> Column:
    """Like :func:`parse_analytics_product`, but fall back to the root object if there is no ``product`` key."""
    return parse_payload(text, fields, or_self=True)["product"]
