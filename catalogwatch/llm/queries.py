"""Queries that run the corpus operators, each taking a Spark session and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogwatch.llm.byte_bpe import BytePairCodec, rank_file_path
from catalogwatch.llm.decontamination import find_leaks
from catalogwatch.llm.documents import (
    DOC_KEY,
    WHITESPACE_PATTERN,
    in_fold,
    select_keyed_text,
)
from catalogwatch.llm.embedding_dedup import group_similar_embeddings
from catalogwatch.llm.language import LanguageIdentifier
from catalogwatch.llm.main_text import main_text
from catalogwatch.llm.mixing import Mix, assign_cyclic_weights, mix_sources
from catalogwatch.llm.pii import SEED_PATTERNS, find_personal_data
from catalogwatch.llm.quality import QualityClassifier
from catalogwatch.llm.simhash import group_near_duplicates
from catalogwatch.llm.substring_dedup import remove_repeated_words
from catalogwatch.llm.suffix_dedup import remove_repeated_bytes
from catalogwatch.operators.joins import lookup


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table, whose items are questions without a separate answer."""
    return read_table(spark, data_dir, "benchmark").select(
        "item_id", F.col("text").alias("question")
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), total_share=1.5, max_epochs=2
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's words in 13-grams that occur in an earlier document, and a digest of the remaining words."""
    result = remove_repeated_words(read_table(spark, data_dir, "documents"), window=13)
    normalized_text = F.trim(
        F.regexp_replace("text", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    return result.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "removed",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's well-formed PII, along with its PII spans of every kind."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, SEED_PATTERNS),
        F.sha2(
            format_spans(
                F.filter("spans", lambda span: span.kind.isin(*SEED_PATTERNS))
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate group at Hamming radius 2."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, with a third of the labels held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    classifier = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        classifier.score(F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum overlap with any one of them."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_benchmark_items(spark, data_dir)).groupBy(*DOC_KEY)
    leaks = leaks.agg(
        F.collect_set("item_id").alias("ids"),
        F.max("question_overlap").alias("overlap"),
    )
    return lookup(select_keyed_text(docs), leaks, DOC_KEY, "left").selectExpr(
        "doc_id",
        "ids IS NOT NULL AS contaminated",
        "bigint(coalesce(array_size(ids), 0)) AS n_items",
        "coalesce(array_join(sort_array(ids), ','), '') AS items",
        "coalesce(overlap, 0) AS overlap",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bytes in 100-byte substrings that also occur earlier, and a digest of the remaining bytes."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of neighbours with cosine similarity of at least 0.95, and its connected component."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text of each web page."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text(F.col("html")).alias("text")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the texts and their labels held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    prediction = LanguageIdentifier.fit(docs.filter(~held_out)).identify(F.col("text"))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).selectExpr(
        "doc_id",
        "held_out",
        "verdict.lang AS lang_pred",
        "verdict.score",
        "verdict.ambiguous",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`build_standard_mix` samples from each document."""
    documents = build_standard_mix(read_table(spark, data_dir, "documents")).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count with a 50,000-token vocabulary, and digests of its token ids and decoded bytes."""
    codec = BytePairCodec(spark, rank_file_path("byte_bpe_50k.tiktoken"))
    return codec.decode(
        codec.encode(read_table(spark, data_dir, "documents"))
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
