"""Column expressions over ``page_fetches`` that classify a fetch by its HTTP status and response body."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HTML_RUNNERS = ("offset", "search", "raw")
BROWSER_RUNNERS = ("jsonfirst", "dom")

# HTTP statuses for rate limiting, and for gateway errors where a proxy could not reach the shop.
THROTTLED_STATUSES = (403, 429)
GATEWAY_STATUSES = (520, 522, 523, 524)


def has_success_status() -> Column:
    """Check for a response with a non-error status, even if its body is empty. Never null."""
    return F.expr("status IS NOT NULL AND status < 400")


def is_ok_with_body() -> Column:
    """Check for status 200 with a non-empty body. Never null."""
    return F.expr("status <=> 200 AND html IS NOT NULL AND html != ''")


def is_throttled() -> Column:
    return F.col("status").isin(*THROTTLED_STATUSES)


def classify_fetch() -> Column:
    """Classify a fetch as ``ok``, ``throttled``, ``gateway``, ``server``, ``network`` or ``fatal``."""
    status = F.col("status")
    return (
        F.when(is_ok_with_body(), "ok")
        .when(is_throttled(), "throttled")
        .when(status.isin(*GATEWAY_STATUSES), "gateway")
        .when(status.between(500, 599), "server")
        .when(status.isNull(), "network")
        .otherwise("fatal")
    )


def classify_attempt() -> Column:
    """Classify an attempt as ``ok``, ``retry`` or ``fatal`` according to its runner's retry policy.

    The offset runner retries gateway errors with a smaller page size, the raw runner retries any
    transient error, and the search runner never retries.
    """
    runner, status = F.col("runner"), F.col("status")
    is_raw = runner == "raw"
    return (
        F.when(F.when(is_raw, is_ok_with_body()).otherwise(has_success_status()), "ok")
        .when((runner == "offset") & status.isin(*GATEWAY_STATUSES), "retry")
        .when(
            is_raw & (status.isNull() | is_throttled() | status.between(500, 599)),
            "retry",
        )
        .otherwise("fatal")
    )
