"""Parse fetch attempts into per-page tiles for the HTML-based runners.

Responses are parsed before attempts are resolved to one per page. Nearly all of them end up
being selected, and resolving first would require shuffling the HTML.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from catalogwatch.operators.attempts import (
    ATTEMPT_COLUMNS,
    classify_attempts,
    resolve_attempts,
)
from catalogwatch.sources.schemas import PAGE_KEY
from catalogwatch.sources.workspace import materialize_parsed, repartition_small_input


def parse_attempts(
    fetches: DataFrame, parse_tiles: Callable[..., DataFrame], page_filter: str
) -> DataFrame:
    """Parse tiles from attempts matching ``page_filter``; every other attempt yields a row with a null ``pos``."""
    attempts = classify_attempts(fetches).selectExpr(
        *ATTEMPT_COLUMNS,
        "url",
        "url AS page_url",
        "fetched_at AS seen_at",
        "logged_at AS loaded_at",
        f"if({page_filter}, html, NULL) AS html",
    )
    tiles = parse_tiles(
        repartition_small_input(attempts),
        *ATTEMPT_COLUMNS,
        "page_url",
        "seen_at",
        "loaded_at",
    )
    return materialize_parsed(tiles, "tiles")


def resolve_pages(parsed_attempts: DataFrame) -> DataFrame:
    """Return one row per page with the selected attempt's ``fetch_id`` and a ``failed`` flag."""
    pages = resolve_attempts(parsed_attempts.filter("pos IS NULL OR pos = 0"))
    return pages.selectExpr(*PAGE_KEY, "fetch_id", "outcome != 'ok' AS failed")


def get_resolved_tiles(parsed_attempts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the tiles of the attempts that :func:`resolve_pages` selected for ``pages``."""
    tiles = parsed_attempts.filter("pos IS NOT NULL").join(
        pages, "fetch_id", "left_semi"
    )
    return tiles.drop(*(column for column in ATTEMPT_COLUMNS if column not in PAGE_KEY))
