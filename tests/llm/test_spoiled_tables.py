"""Tests for the corpus queries on realistic tables that contain nulls."""

import pytest

import corpus_pipeline
from catalogwatch.llm import queries
from tests.llm.corpora import to_multiset

# Maps each query to its input table and the SQL predicate that must hold for rows with null content.
NULL_CONTENT_EXPECTATIONS = {
    queries.substring_dedup: (
        "documents",
        "n_words = 0 AND n_removed = 0 AND kept_sha256 = sha2('', 256)",
    ),
    queries.personal_data: (
        "documents",
        "n_email = 0 AND spans = '' AND base_sha256 = sha2('', 256)",
    ),
    queries.simhash_near_dedup: (
        "documents",
        "fingerprint = repeat('0', 16) AND component_id <= doc_id",
    ),
    queries.quality_scores: ("documents", "score BETWEEN 0 AND 1"),
    queries.benchmark_contamination: ("documents", "NOT contaminated AND n_items = 0"),
    queries.suffix_array_dedup: (
        "documents",
        "n_bytes = 0 AND n_spans = 0 AND kept_sha256 = sha2('', 256)",
    ),
    queries.embedding_near_dedup: ("embeddings", "n_links = 0 AND kept"),
    queries.page_main_text: ("pages", "text = '' AND n_chars = 0"),
    queries.language_id: ("documents", "lang_pred = 'und' AND score = 0"),
    queries.source_mix: ("documents", "size = 0 AND taken = 0"),
}
ID_AND_CONTENT_COLUMNS = {
    "documents": ("doc_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "html"),
}


@pytest.mark.parametrize("query", NULL_CONTENT_EXPECTATIONS)
def test_returns_one_result_per_input_row(spark, spoiled_dir, query):
    table, condition = NULL_CONTENT_EXPECTATIONS[query]
    id_col, content_col = ID_AND_CONTENT_COLUMNS[table]
    input_df = queries.read_table(spark, spoiled_dir, table).selectExpr(
        id_col, f"{content_col} IS NULL AS is_null"
    )
    result_df = query(spark, spoiled_dir).join(input_df.distinct(), id_col, "left")
    assert to_multiset(
        result_df.selectExpr(id_col, f"NOT is_null OR ({condition})")
    ) == to_multiset(input_df.selectExpr(id_col, "true"))


def test_pipeline_excludes_documents_with_null_text(spark, spoiled_dir):
    non_null_df = (
        queries.read_table(spark, spoiled_dir, "documents")
        .filter("text IS NOT NULL")
        .select("doc_id")
    )
    assert (
        set()
        < set(corpus_pipeline.run(spark, spoiled_dir).select("doc_id").collect())
        <= set(non_null_df.collect())
    )
