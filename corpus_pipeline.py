"""Pipeline that builds a training mix from raw documents.

Each stage takes a session, the previous stage's output, and the table directory. Every stage except the
last preserves its input columns, whatever the schema, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogwatch.llm.decontamination import drop_contaminated
from catalogwatch.llm.language import LanguageIdentifier
from catalogwatch.llm.mixing import with_piece_texts
from catalogwatch.llm.pii import redact_personal_data
from catalogwatch.llm.queries import (
    read_benchmark_items,
    read_table,
    build_standard_mix,
)
from catalogwatch.llm.simhash import drop_near_duplicates
from catalogwatch.sources.workspace import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or have an ambiguous language, and fill in null ``lang`` values.

    The identifier is trained on the labeled documents. If there are none, only texts without letters are dropped.
    """
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        return docs.filter(F.col("text").cast("string").rlike(r"\p{L}"))
    # Expand the prediction through a one-row generator so Spark does not re-evaluate it for the filter.
    predictions_df = docs.select(
        F.struct("*").alias("row"),
        F.inline_outer(F.array(identifier.identify(F.col("text")))),
    )
    labeled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang"))
    return (
        predictions_df.filter("NOT ambiguous")
        .select(labeled_row.alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the lowest id in each cluster linked by SimHash distance <= 2."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix as text chunks, to be read in ``slot`` and ``offset`` order.

    Each slot holds one block from a single source. Texts without words produce no chunks, and a null source is
    treated as its own source.
    """
    return with_piece_texts(build_standard_mix(docs).pieces, docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", redact),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the ``documents`` table, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
