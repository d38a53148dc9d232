"""Data quality checks for crawls: broken snapshot detection, column profiling and capture time summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.functions.times import file_stamp, format_month, parse_capture_time
from catalogwatch.operators.snapshots import select_distinct_rows, deduplicate_rows
from catalogwatch.sources.schemas import ROW_KEY, RUN_KEY

BASELINE_RUNS = 5
MONITORED_COLUMNS = ("product_id", "brand", "sale_price")

PROFILED_COLUMNS = (
    "product_id",
    "sku",
    "name",
    "brand",
    "category",
    "department",
    "promo",
    "availability",
    "image_url",
    "enlace",
)

# A report column's width is its longest value plus padding, clamped to these bounds.
MIN_WIDTH, MAX_WIDTH, PADDING = 10, 60, 2


def classify_snapshot_quality(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Classify each run as ``empty``, ``short``, ``lost_column`` or ``ok`` against its listing's previous five runs.

    A column is populated in a run if most of its values are non-null. It is lost if it was populated
    in most of the baseline runs but is not in the current one.
    """
    run_stats = (
        rows.selectExpr(
            *ROW_KEY,
            *(f"{column} IS NOT NULL AS {column}" for column in MONITORED_COLUMNS),
        )
        .distinct()
        .groupBy(*RUN_KEY)
        .agg(
            F.expr("count(*) AS n_rows"),
            *(
                F.expr(f"int(count_if({column}) * 2 > count(*)) AS {column}")
                for column in MONITORED_COLUMNS
            ),
        )
    )
    baseline_window = (
        Window.partitionBy("prefix").orderBy("stamp").rowsBetween(-BASELINE_RUNS, -1)
    )
    lost_column_exprs = [
        F.when(
            F.expr(f"n_rows > 0 AND {column} = 0")
            & (F.avg(column).over(baseline_window) > 0.5),
            column,
        )
        for column in MONITORED_COLUMNS
    ]
    status_expr = """
        CASE WHEN n_rows = 0 THEN 'empty'
             WHEN n_rows < usual_rows / 2 THEN 'short'
             WHEN lost_columns != '' THEN 'lost_column'
             ELSE 'ok'
        END"""
    return (
        runs.join(run_stats, list(RUN_KEY), "left")
        .fillna(0, ["n_rows", *MONITORED_COLUMNS])
        .select(
            *RUN_KEY,
            "n_rows",
            F.percentile("n_rows", 0.5).over(baseline_window).alias("usual_rows"),
            F.concat_ws(",", *lost_column_exprs).alias("lost_columns"),
        )
        .withColumn("verdict", F.expr(status_expr))
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts and the report width for each listing and text column."""
    return (
        deduplicate_rows(rows.select(*ROW_KEY, *PROFILED_COLUMNS))
        .unpivot("prefix", list(PROFILED_COLUMNS), "column_name", "value")
        .groupBy("prefix", "column_name", "value")
        .count()
        .groupBy("prefix", "column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(value IS NULL, count, 0)) AS n_null"),
            F.expr("sum(if(value = '', count, 0)) AS n_empty"),
            F.expr("count(value) AS n_distinct"),
            F.expr("nvl(max(length(value)), 0) AS max_length"),
        )
        .withColumn(
            "report_width",
            F.expr(
                f"least(greatest(max_length + {PADDING}, {MIN_WIDTH}), {MAX_WIDTH})"
            ),
        )
    )


def summarize_capture_times(rows: DataFrame) -> DataFrame:
    """Return each snapshot's capture time range in UTC, with the file stamp and month of the earliest capture."""
    return (
        select_distinct_rows(
            rows.withColumn("captured", parse_capture_time("captured_at")), "captured"
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(captured IS NULL) AS n_unreadable"),
            F.expr("min(captured) AS first_utc"),
            F.expr("max(captured) AS last_utc"),
        )
        .withColumns(
            {
                "file_stamp": file_stamp("first_utc"),
                "capture_month": format_month("first_utc"),
            }
        )
    )
