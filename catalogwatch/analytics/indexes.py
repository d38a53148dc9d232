"""Price indexes per listing, with a base value of 100 at the first snapshot."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.operators.joins import lookup
from catalogwatch.operators.snapshots import (
    observations,
    product_timeline_window,
    build_snapshot_sequence,
)
from catalogwatch.sources.schemas import RUN_KEY
from catalogwatch.sources.workspace import materialize

# Snapshot-to-snapshot price ratios outside this range are treated as parsing errors and excluded.
PRICE_RATIO_BOUNDS = (0.1, 10.0)

# Convergence tolerance for the solver, relative to the initial residual.
_TOLERANCE = 1e-13


def compute_chained_index(rows: DataFrame) -> DataFrame:
    """Compute a chained Jevons index: chain the geometric mean price ratios of matched products across snapshots."""
    product_window = product_timeline_window()
    mean_log_ratios = (
        observations(rows, "sale_price")
        .where("sale_price > 0")
        .withColumns(
            {
                "prev_stamp": F.lag("stamp").over(product_window),
                "ratio": F.col("sale_price") / F.lag("sale_price").over(product_window),
            }
        )
        .where(F.col("ratio").between(*PRICE_RATIO_BOUNDS))
        .groupBy(*RUN_KEY, "prev_stamp")
        .agg(F.expr("count(*) AS n_matched"), F.expr("avg(ln(ratio)) AS step"))
    )
    cumulative_window = Window.partitionBy("prefix").orderBy("stamp")
    return (
        build_snapshot_sequence(rows)
        .join(mean_log_ratios, [*RUN_KEY, "prev_stamp"], "left")
        .fillna(0, ["n_matched", "step"])
        .select(
            *RUN_KEY,
            "n_matched",
            F.exp("step").alias("step_ratio"),
            (100 * F.exp(F.sum("step").over(cumulative_window))).alias("price_index"),
        )
    )


def compute_fixed_effects_index(rows: DataFrame) -> DataFrame:
    """Fit ``ln(price) = product effect + snapshot effect`` per listing, by least squares.

    Using all snapshots at once avoids chain drift. The index is null for snapshots that are not
    connected to the first, directly or transitively, through shared products.

    Spark eliminates the product effects by demeaning, leaving one linear equation per snapshot. Its
    right-hand side sums the deviations from each product's mean, and two snapshots are coupled by
    ``1/k`` for every shared product observed ``k`` times. Only that sparse system is solved in Python.
    """
    product_window = product_timeline_window()
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    demeaned_prices = (
        observations(rows, "sale_price")
        .where("sale_price > 0")
        .transform(lookup, build_snapshot_sequence(rows), RUN_KEY)
        .select(
            *RUN_KEY,
            "product_id",
            "seq",
            (
                F.log("sale_price") - F.avg(F.log("sale_price")).over(unbounded_window)
            ).alias("deviation"),
            F.count("*").over(unbounded_window).alias("k"),
            (~F.lag("seq").over(product_window).eqNullSafe(F.col("seq") - 1)).alias(
                "arrives"
            ),
            (~F.lead("seq").over(product_window).eqNullSafe(F.col("seq") + 1)).alias(
                "leaves"
            ),
        )
    )
    demeaned_prices = materialize(demeaned_prices, "deviations")
    equations = (
        demeaned_prices.groupBy(*RUN_KEY, "seq")
        .agg(F.expr("count(*) AS n_products"), F.expr("sum(deviation) AS deviation"))
        .groupBy("prefix")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(seq, stamp, n_products, deviation))) AS snapshots"
            )
        )
    )
    solve_udf = F.arrow_udf(_solve_listings, "array<double>")
    return (
        equations.join(_build_coupling_corners(demeaned_prices), "prefix")
        .withColumn(
            "effects", solve_udf("snapshots.seq", "snapshots.deviation", "corners")
        )
        .selectExpr("prefix", "inline(arrays_zip(snapshots, effects))")
        .selectExpr(
            "prefix",
            "snapshots.stamp",
            "snapshots.n_products",
            "100 * exp(effects) AS price_index",
        )
    )


def _build_coupling_corners(demeaned_prices: DataFrame) -> DataFrame:
    """Build each listing's ``corners``, a sparse difference array whose 2D prefix sum is the coupling matrix.

    A product's spells of consecutive snapshots form rectangular blocks in that matrix, so it adds a few
    corners rather than one entry per snapshot pair. A spell's start is encoded as ``+seq`` and its
    exclusive end as ``-seq``.
    """
    # Round weights to multiples of 2**-40 so a block's corners cancel exactly, with no rounding error outside it.
    weight_expr = f"rint({2**40} / k) / {2**40}"
    return (
        demeaned_prices.where("arrives OR leaves")
        .withColumn(
            "ends",
            F.expr(
                "array_compact(array(if(arrives, seq, NULL), if(leaves, -seq - 1, NULL)))"
            ),
        )
        .groupBy("product_id", "prefix", "k")
        .agg(F.expr("sort_array(flatten(collect_list(ends))) AS ends"))
        .groupBy("prefix", "k", "ends")
        .count()
        .selectExpr("*", "explode(ends) AS one")
        .selectExpr("*", "explode(ends) AS other")
        .groupBy("prefix", F.expr("abs(one) AS row"), F.expr("abs(other) AS column"))
        .agg(F.expr(f"sum(sign(one) * sign(other) * count * {weight_expr}) AS weight"))
        .groupBy("prefix")
        .agg(F.expr("collect_list(struct(row, column, weight)) AS corners"))
    )


def _solve_listings(
    seqs: pa.Array, deviations: pa.Array, corners: pa.Array
) -> pa.Array:
    effects = [
        _solve_snapshot_effects(
            seq.values.to_numpy(), deviation.values.to_numpy(), corner.values
        )
        for seq, deviation, corner in zip(seqs, deviations, corners)
    ]
    return pa.array(effects, pa.list_(pa.float64()), from_pandas=True)


def _solve_snapshot_effects(
    seqs: np.ndarray, deviations: np.ndarray, corners: pa.StructArray
) -> np.ndarray:
    """Solve for one listing's snapshot effects, with the first fixed at 0. Undetermined effects are NaN."""
    row, column, weight = (
        field.to_numpy() for field in corners.sort(by="row").flatten()
    )
    first_snapshot_idx = seqs.searchsorted(column)
    last_corner_idx = row.searchsorted(seqs, "right") - 1

    def coupling_matvec(vector: np.ndarray) -> np.ndarray:
        """Compute the matrix-free product with the coupling matrix, in extended precision as most terms cancel."""
        suffix_sums = np.append(vector, 0)[::-1].cumsum(dtype=np.longdouble)[::-1]
        return (
            (weight * suffix_sums[first_snapshot_idx])
            .cumsum()[last_corner_idx]
            .astype(float)
        )

    is_first = visited = frontier = np.arange(len(seqs)) == 0
    while frontier.any():
        # A shared product has a weight of at least 1/len(seqs); anything far below that is rounding error.
        frontier = (coupling_matvec(frontier) > 0.5 / len(seqs)) & ~visited
        visited = visited | frontier
    is_free = visited & ~is_first
    n_products = coupling_matvec(np.ones(len(seqs)))
    effects = _solve_conjugate_gradient(
        lambda x: is_free * (n_products * x - coupling_matvec(x)),
        is_free * deviations,
        n_products,
    )
    return np.where(visited, effects, np.nan)


def _solve_conjugate_gradient(
    matvec: Callable, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs``, preconditioned by its approximate ``diagonal``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    while error > _TOLERANCE**2 * initial_error:
        matvec_result = matvec(direction)
        step_size = error / (direction @ matvec_result)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_result
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return solution
