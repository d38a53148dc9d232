"""Mix sources to target weights, interleaved so that every part of a training run sees the same proportions.

Each source's documents are shuffled, concatenated, repeated until its target is reached and split into blocks with
a fixed word count. The training order is a sequence of *slots*, one per block. Slot ``i`` maps to the golden-ratio
point ``i / phi`` modulo 1, and is assigned to the source whose cumulative weight interval contains that point. A
source's ``k``-th slot gets its ``k``-th block. Everything runs as Spark SQL expressions.
"""

from collections.abc import Sequence
from math import gcd, inf, sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.llm.documents import (
    DOC_KEY,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    key_columns,
    select_keyed_text,
    deduplicate_by_key,
    text_or_empty,
)
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.ordering import with_preceding_aggregates
from catalogwatch.sources.workspace import materialize, choose_task_count

BLOCK_WORDS = 2048
_SLOTS_PER_TASK = 1 << 18


class Mix(NamedTuple):
    """The result of mixing: ``pieces`` holds the mixed data, and ``documents`` reports the usage of each input row.

    A piece is the part of a document in one block: ``slot``, ``offset`` within the block, ``doc_id``, the
    document's key, ``source``, ``epoch``, ``first_word`` and ``n_words``. ``documents`` has ``doc_id``, ``source``,
    ``size``, its source's ``source_size`` and ``target``, and the number of words ``taken``, including repeats.
    """

    pieces: DataFrame
    documents: DataFrame


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with the null source last."""
    sources = (
        docs.select(F.col("source").cast("string"), _source_key())
        .distinct()
        .repartitionByRange("source_key")
    )
    sources = materialize(
        sources.withColumn("part", F.spark_partition_id()), "source-names"
    )
    ranked = with_preceding_aggregates(
        sources, [], ["source_key"], F.col("part"), sums={"rank": F.lit(1)}
    )
    return ranked.select(
        "source",
        F.lit(list(map(float, cycle)))[F.col("rank") % len(cycle)].alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Sample ``total_share`` times the corpus word count from its sources, in proportion to their ``weights``.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the others by weight.
    Each source contributes exactly its target, rounded to the nearest word, so its last block may be short and its last
    document truncated. The null source is treated like any other. Sources without a positive weight and texts without
    words contribute nothing. Duplicate rows are sampled separately. The result is deterministic for a given ``seed``.
    Empty input produces an empty mix.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = docs.select(
        "doc_id",
        *key_columns(),
        F.col("source").cast("string"),
        _source_key(),
        word_count,
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = _compute_source_targets(
        doc_sizes, weights, total_share, max_epochs, block_words
    )

    shuffled = doc_sizes.withColumn("lot", F.xxhash64(F.lit(seed), *DOC_KEY))
    doc_offsets = with_preceding_aggregates(
        shuffled,
        ["source_key"],
        ["lot", *DOC_KEY],
        _shuffle_key_range(doc_sizes),
        {"position": F.col("size")},
    )
    doc_offsets = materialize(lookup(doc_offsets, sources, "source_key"), "shuffled")

    pieces = _pieces(doc_offsets, max_epochs, block_words).join(
        _schedule_slots(sources), ["source_key", "block"]
    )
    # Within a source, position and size uniquely identify any row that has words, even among duplicates.
    row_key = ["source_key", "position", "size"]
    documents = lookup(
        doc_offsets,
        pieces.groupBy(*row_key).agg(F.sum("n_words").alias("taken")),
        row_key,
        "left",
    )
    return Mix(
        pieces.select(
            "slot",
            "offset",
            "doc_id",
            *DOC_KEY,
            "source",
            "epoch",
            "first_word",
            "n_words",
        ),
        documents.selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        ),
    )


def with_piece_texts(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace the document key in ``pieces`` with each piece's ``text``, preserving the original whitespace.

    A task holds one document's word array in memory at a time, which takes about ten times the size of its text.
    """
    columns = [name for name in pieces.columns if name not in DOC_KEY]
    pieces_by_doc = pieces.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct(*columns)).alias("pieces")
    )
    words = F.regexp_extract_all(
        "text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    tokenized = (
        deduplicate_by_key(select_keyed_text(docs).drop("doc_id"))
        .join(pieces_by_doc, DOC_KEY)
        .select("pieces", words.alias("words"))
    )
    text = F.expr("array_join(slice(words, int(first_word) + 1, int(n_words)), '')")
    return tokenized.select("words", F.inline("pieces")).select(
        *columns, text.alias("text")
    )


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts the null source last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    ).alias("source_key")


def _shuffle_key_range(df: DataFrame) -> Column:
    """Bucket the shuffle key ``lot`` into ordered ranges, with at least as many ranges as tasks."""
    return F.shiftright("lot", 64 - choose_task_count(df.sparkSession).bit_length())


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's size, ``target``, rounded word ``quota``, ``n_blocks`` and block offset (``below``)."""
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(source_sizes.join(weights, "source_key", "left"), "sources")

    max_words = (F.col("source_size") * max_epochs).cast("double")
    words_per_weight = _solve_words_per_weight(sources, max_words, total_share)
    target = F.when(
        F.col("weight").isNotNull(),
        F.least(max_words, F.col("weight") * words_per_weight),
    ).otherwise(0.0)
    sources = sources.select(
        "source_key",
        "source_size",
        target.alias("target"),
        F.xxhash64("source_key").alias("lot"),
    )
    sources = sources.selectExpr(
        "*", "floor(target + 0.5D) AS quota", f"ceil(quota / {block_words}) AS n_blocks"
    )
    source_offsets = with_preceding_aggregates(
        sources,
        [],
        ["lot", "source_key"],
        _shuffle_key_range(doc_sizes),
        {"below": F.col("n_blocks")},
    )
    return materialize(source_offsets.drop("lot"), "targets")


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, total_share: float
) -> float:
    """Solve for words per unit weight by water-filling, so uncapped sources make up for those at ``max_words``."""
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return inf
        if n_capped == prev_n_capped:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (total_share * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _schedule_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a ``source_key``, and its rank among that source's slots as ``block``.

    The points come from a lattice, ``slot * stride`` modulo the number of slots. They are as evenly spread as
    multiples of the golden ratio, and cover every block exactly once.
    """
    n_sources, n_slots = sources.agg(
        F.count("*"), F.coalesce(F.sum("n_blocks"), F.lit(0))
    ).first()
    point = F.pmod(
        F.col("slot").cast("decimal(19, 0)") * golden_ratio_stride(n_slots),
        F.lit(max(n_slots, 1)),
    )
    slots = (
        sources.sparkSession.range(n_slots)
        .toDF("slot")
        .withColumn("point", point.cast("long"))
    )

    # Binned range join: with about as many cells as sources, each point joins to two sources on average.
    cell_width = n_slots // max(n_sources, choose_task_count(sources.sparkSession)) + 1
    cells = F.expr(
        f"explode(sequence(below DIV {cell_width}, (below + n_blocks - 1) DIV {cell_width}))"
    )
    source_ranges = sources.filter("n_blocks > 0").select(
        "source_key", "below", "n_blocks", cells.alias("cell")
    )
    slots = lookup(
        slots.withColumn("cell", F.expr(f"point DIV {cell_width}")),
        source_ranges,
        "cell",
    )
    slots = slots.filter("point >= below AND point < below + n_blocks").select(
        "slot", "source_key"
    )
    ranked = with_preceding_aggregates(
        slots,
        ["source_key"],
        ["slot"],
        F.expr(f"slot DIV {_SLOTS_PER_TASK}"),
        {"rank": F.lit(1)},
    )
    return ranked.withColumnRenamed("rank", "block")


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride coprime to ``n_slots`` and close to ``n_slots / phi``.

    A lattice's discrepancy is bounded by the sum of the continued fraction terms of ``stride / n_slots``, so the
    nearby candidate with the smallest sum is chosen.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, remainder = 0, n_slots
        while stride:
            total, remainder, stride = (
                total + remainder // stride,
                stride,
                remainder % stride,
            )
        return total

    ideal = round(n_slots * (sqrt(5) - 1) / 2)
    candidates = sorted(
        range(max(ideal - 64, 1), ideal + 65), key=lambda stride: abs(stride - ideal)
    )
    return min(
        (stride for stride in candidates if gcd(stride, n_slots) == 1),
        key=sum_continued_fraction_terms,
    )


def _pieces(doc_offsets: DataFrame, max_epochs: int, block_words: int) -> DataFrame:
    """Repeat each source's documents up to its quota, and split them at block boundaries."""
    return (
        doc_offsets.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .selectExpr(
            "*",
            "epoch * source_size + position AS start",
            "least(start + size, quota) AS stop",
        )
        .filter("start < stop")
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words})) AS block",
        )
        .selectExpr(
            "*",
            f"greatest(start - block * {block_words}, 0) AS offset",
            f"greatest(block * {block_words} - start, 0) AS first_word",
            f"least(stop, (block + 1) * {block_words}) - start - first_word AS n_words",
        )
    )
