"""Identity resolution for product ids that a shop reissued or split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.urls import strip_query
from catalogwatch.operators.components import group_by_shared_tokens
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.snapshots import with_site
from catalogwatch.sources.workspace import materialize


def resolve_product_identities(
    snapshot_rows: DataFrame, listings: DataFrame
) -> DataFrame:
    """Map each site's product ids to ``identity_id``, the smallest id in their connected component.

    Two ids are connected if they ever shared a SKU or a URL, ignoring its query string and fragment.
    """
    identifiers = snapshot_rows.filter("product_id IS NOT NULL").select(
        "prefix", "product_id", "sku", strip_query("enlace").alias("link")
    )
    identifiers = materialize(
        with_site(identifiers, listings).drop("prefix").distinct(), "traits"
    )
    tokens = (
        identifiers.unpivot(["site", "product_id"], ["sku", "link"], "kind", "value")
        .filter("value != ''")
        .selectExpr(
            "struct(site, product_id) AS node", "struct(value, kind, site) AS token"
        )
    )
    roots = group_by_shared_tokens(tokens).selectExpr(
        "node.*", "root.product_id AS identity_id"
    )
    component_sizes = roots.groupBy("site", "identity_id").agg(
        F.expr("count(*) + 1 AS n_ids")
    )
    return (
        identifiers.select("site", "product_id")
        .distinct()
        .join(roots, ["site", "product_id"], "left")
        .withColumn("identity_id", F.coalesce("identity_id", "product_id"))
        .transform(lookup, component_sizes, ["site", "identity_id"], "left")
        .selectExpr("site", "product_id", "identity_id", "nvl(n_ids, 1) AS n_ids")
    )
