"""Detect and redact PII using regex-matched entities and additional identifiers bootstrapped from their contexts.

Email addresses, IP addresses, card numbers, phone numbers and access keys are the *seeds*. The one or two words
before or after a mention form a *context pattern*.

A context pattern is trusted if enough of its occurrences across the corpus are adjacent to known PII. Other candidate
identifiers adjacent to it are then learned as PII, which may in turn make more patterns trusted.
Everything runs as Spark SQL expressions.
"""

import warnings
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    text_or_empty,
    nest_with_key,
)
from catalogwatch.operators.joins import lookup
from catalogwatch.sources.workspace import materialize

# Regexes for the seed entities. Possessive quantifiers and lookbehinds do not change the matches, but keep
# matching time linear and stack depth constant on long runs of letters or digits.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET_KIND = "secret"
# A long run of key characters containing a digit, after a label such as "token =" or with a known provider prefix.
_SECRET_PATTERN = (
    r"(?<![\w+/-])(?=[\w+/-]{16})(?:(?=AKIA|gh[opsu]_|sk[-_]|xox[abp]-)"
    r"""|(?<=(?i:token|secret|password|key)["']?\s{0,3}[=:]\s{0,3}["']?))(?=[A-Za-z_+/-]*+[0-9])[\w+/-]++=*+"""
)
LEARNED_KIND = "identifier"
# A token containing a digit or "@", plus any trailing digit groups.
_IDENTIFIER_PATTERN = r"(?<![\p{L}0-9._@+/-])[\p{L}._+/-]*+[0-9@](?:[._@+/-]*+[\p{L}0-9]++|(?<=[0-9])\)? \(?[0-9]++)*+"
_PII_PATTERNS = {
    **SEED_PATTERNS,
    SECRET_KIND: _SECRET_PATTERN,
    LEARNED_KIND: _IDENTIFIER_PATTERN,
}

_MAX_BROADCAST_PHRASES = 1_000_000
_MIN_IMPROVEMENT = 0.01
_CONTEXT_KEYS = ["side", "phrase"]


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for bootstrapping identifiers from context patterns.

    A pattern is trusted once it has ``min_support`` distinct known instances and reaches ``min_confidence``.
    Its confidence is the total confidence of its adjacent mentions, divided by its corpus frequency plus one.
    Iteration continues until the confidences converge, which is guaranteed because they are non-decreasing and
    bounded by one. A warning is emitted if ``max_iterations`` is set and reached before convergence.

    An identifier of any length is learned if at least ``min_share`` of its contexts are trusted patterns. This
    prevents a common number that follows "write to" once from being flagged as PII everywhere.
    """

    min_confidence: float = 0.5
    min_support: int = 3
    max_iterations: int | None = None
    min_share: float = 0.01


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return one row per input row with ``doc_id`` and its PII ``spans`` (``kind``, ``start``, exclusive ``end``).

    Offsets are in code points. Spans are sorted by start, then by kind in :data:`SEED_PATTERNS` order.
    Matches of each kind are leftmost and non-overlapping. IP addresses with an octet over 255, card numbers that fail
    the Luhn check or do not have 12 to 19 digits, and phone numbers that do not have 9 to 15 digits are dropped.
    Access keys have kind :data:`SECRET_KIND`. Any other mention of a known value has kind :data:`LEARNED_KIND` and
    never overlaps another span. Null or empty text has no spans, and empty input returns no rows. Each task holds
    the words of one full document in memory at a time, which takes about ten times the size of its text.
    """
    doc_spans = lookup(
        select_keyed_text(docs).drop("text"),
        _spans_by_document(docs, config),
        DOC_KEY,
        "left",
    )
    spans = F.transform(
        "spans",
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return doc_spans.select("doc_id", F.coalesce(spans, F.array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a tag such as ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans are merged under the first span's tag. Text without spans, including null text, is unchanged.
    """
    candidate_docs = lookup(
        nest_with_key(docs.filter(_may_contain_pii())),
        _spans_by_document(docs, config),
        DOC_KEY,
        "left",
    )
    # Bind the bytes to a lambda variable so the text is converted once rather than once per span.
    redaction_sql = """transform(array(binary(make_valid_utf8(string(row.text)))), bytes -> concat(
        array_join(transform(filter(spans, span -> span.first_byte >= span.covered), span -> concat(
            string(substring(bytes, span.covered + 1, span.first_byte - span.covered)), '<', upper(span.kind), '>'
        )), ''),
        string(substring(bytes, array_max(spans.end_byte) + 1))
    ))[0]"""
    text = F.when(F.col("spans").isNotNull(), F.expr(redaction_sql)).otherwise(
        F.col("row.text")
    )
    candidate_docs = candidate_docs.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")
    return docs.filter(~_may_contain_pii()).union(candidate_docs)


def _may_contain_pii() -> Column:
    """Return a prefilter for text containing a digit or "@", which every PII regex requires."""
    return text_or_empty().rlike("[0-9@]")


def _spans_by_document(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    mentions = materialize(_extract_mentions(docs), "mentions")
    known_instances = _bootstrap_instances(mentions, docs, config)
    learned_mentions = lookup(
        mentions.filter(F.col("kind") == LEARNED_KIND),
        known_instances,
        "value",
        "left_semi",
    )
    spans = mentions.filter(F.col("kind") != LEARNED_KIND).unionByName(learned_mentions)
    preceding_window = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "covered", F.coalesce(F.max("end_byte").over(preceding_window), F.lit(0))
    )
    span = F.struct("start", "rank", "kind", "end", "first_byte", "end_byte", "covered")
    return spans.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return each match of each PII regex with its index, the gap since the previous match and its context hashes."""
    text = F.col("text")
    match_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(rank).alias("rank"),
            F.regexp_extract_all(text, F.lit(regex), 0).alias("values"),
            F.split(text, regex).alias("gaps"),
        )
        for rank, (kind, regex) in enumerate(_PII_PATTERNS.items())
    ]
    texts = select_keyed_text(docs.filter(_may_contain_pii())).withColumn(
        "text", F.make_valid_utf8(text)
    )
    matches_by_kind = texts.select(*DOC_KEY, F.inline(F.array(*match_structs)))
    matches = matches_by_kind.select(
        *DOC_KEY,
        "kind",
        "rank",
        "gaps",
        F.posexplode_outer("values").alias("number", "value"),
    )
    text_before = F.get("gaps", F.col("number"))
    text_after = F.get("gaps", F.col("number") + 1)
    return matches.filter("value IS NOT NULL").select(
        *DOC_KEY,
        "kind",
        "rank",
        "number",
        "value",
        F.length(text_before).alias("gap"),
        F.octet_length(text_before).alias("gap_bytes"),
        _context_phrase_hashes(
            F.reverse(_words(F.reverse(_first_two_words(F.reverse(text_before))))),
            backwards=True,
        ).alias("before"),
        _context_phrase_hashes(
            _words(_first_two_words(text_after)), backwards=False
        ).alias("after"),
    )


def _first_two_words(text: Column) -> Column:
    """Return the prefix of ``text`` through the end of its second word, with no length limit."""
    return F.regexp_extract(text, r"^(?:\P{L}*+\p{L}*+){2}", 0)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _context_phrase_hashes(words_nearest_first: Column, backwards: bool) -> Column:
    """Return the hashes of the adjacent unigram and bigram, each null if there are too few words."""
    nearest = F.get(words_nearest_first, 0)
    second_nearest = F.get(words_nearest_first, 1)
    bigram_hash = (
        F.xxhash64(second_nearest, nearest)
        if backwards
        else F.xxhash64(nearest, second_nearest)
    )
    return F.array(
        F.when(nearest.isNotNull(), F.xxhash64(nearest)),
        F.when(second_nearest.isNotNull(), bigram_hash),
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return valid seeds and the candidate identifiers that do not overlap them, deduplicated and with offsets."""
    cumulative_window = (
        Window.partitionBy(*DOC_KEY, "rank")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offsets = {
        "end": F.sum(F.col("gap") + F.length("value"))
        .over(cumulative_window)
        .cast("int"),
        "end_byte": F.sum(F.col("gap_bytes") + F.octet_length("value"))
        .over(cumulative_window)
        .cast("int"),
    }
    start_offsets = {
        "start": F.col("end") - F.length("value"),
        "first_byte": F.col("end_byte") - F.octet_length("value"),
    }
    matches = _find_matches(docs).distinct().repartition(*DOC_KEY)
    mentions = (
        matches.withColumns(end_offsets)
        .filter(_is_well_formed())
        .withColumns(start_offsets)
    )

    is_seed = F.col("kind") != LEARNED_KIND
    doc_window = Window.partitionBy(*DOC_KEY)
    max_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (max_seed_end > F.col("start")) | (next_seed_start < F.col("end")), F.lit(False)
    )
    return (
        mentions.withColumn("wanted", is_seed | ~overlaps_seed)
        .filter("wanted")
        .drop("wanted", "gap", "gap_bytes")
    )


def _is_well_formed() -> Column:
    kind = F.col("kind")
    digits = F.regexp_replace("value", "[^0-9]", "")
    weighted_digits = F.transform(
        F.split(F.reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    luhn_sum = F.aggregate(
        weighted_digits,
        F.lit(0),
        lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x),
    )
    return (
        F.when(
            kind == "ip",
            F.col("value").rlike(
                r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
            ),
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(12, 19), luhn_sum % 10 == 0).otherwise(
                False
            ),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _bootstrap_instances(
    mentions: DataFrame, docs: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the ``value`` and ``confidence`` of the seeds and of all identifiers learned from them."""
    seeds = (
        mentions.filter(F.col("kind") != LEARNED_KIND)
        .select("value", F.lit(1.0).alias("confidence"))
        .distinct()
    )
    contexts = mentions.selectExpr(
        "value", "stack(2, 'before', before, 'after', after) AS (side, phrases)"
    )
    edges = contexts.select(
        "value", "side", F.explode("phrases").alias("phrase")
    ).filter("phrase IS NOT NULL")
    edges = materialize(
        edges.groupBy("value", *_CONTEXT_KEYS).agg(F.count("*").alias("n_mentions")),
        "contexts",
    )
    candidate_patterns = (
        edges.groupBy(*_CONTEXT_KEYS)
        .count()
        .filter(F.col("count") >= config.min_support)
    )
    phrase_counts = _count_phrase_occurrences(
        docs, materialize(candidate_patterns.select("phrase").distinct(), "phrases")
    )

    known_instances = seeds = materialize(seeds, "instances")
    total_confidence = 0.0
    for _ in islice(count(), config.max_iterations):
        pattern_stats = (
            lookup(edges, known_instances, "value")
            .groupBy(*_CONTEXT_KEYS)
            .agg(
                F.count("*").alias("support"),
                F.sum(F.col("n_mentions") * F.col("confidence")).alias("hits"),
            )
        )
        trusted_patterns = (
            lookup(
                pattern_stats.filter(F.col("support") >= config.min_support),
                phrase_counts,
                "phrase",
            )
            .selectExpr(
                *_CONTEXT_KEYS, "hits / (greatest(n_uses, hits) + 1) AS confidence"
            )
            .filter(F.col("confidence") >= config.min_confidence)
        )
        trusted_patterns = materialize(trusted_patterns, "patterns")
        if trusted_patterns.isEmpty():
            break
        # Combine pattern confidences with noisy-OR: an instance is wrong only if all its patterns are.
        confidence = (1 - F.product(1 - F.col("confidence"))).alias("confidence")
        trusted_share = F.expr(
            "sum(n_mentions) FILTER (WHERE confidence IS NOT NULL) / sum(n_mentions) AS share"
        )
        learned_instances = (
            lookup(edges, trusted_patterns, _CONTEXT_KEYS, "left")
            .groupBy("value")
            .agg(confidence, trusted_share)
        )
        learned_instances = (
            learned_instances.filter(F.col("share") >= config.min_share)
            .drop("share")
            .join(seeds, "value", "left_anti")
        )
        known_instances = materialize(seeds.unionByName(learned_instances), "instances")
        previous_total = total_confidence
        total_confidence = known_instances.agg(F.sum("confidence")).first()[0]
        if total_confidence - previous_total < _MIN_IMPROVEMENT:
            break
    else:
        message = f"max_iterations={config.max_iterations} ended learning early; identifiers may be missed"
        warnings.warn(message, RuntimeWarning, stacklevel=4)
    return known_instances


def _count_phrase_occurrences(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count occurrences of the hashed ``phrases`` across the corpus, excluding text inside identifiers."""
    stripped_text = F.when(
        _may_contain_pii(), F.regexp_replace(text_or_empty(), _IDENTIFIER_PATTERN, " ")
    ).otherwise(text_or_empty())
    # Use the outer explode: with a plain one, Spark infers a filter that tokenizes each text a second time.
    words = docs.select(_words(stripped_text).alias("words")).select(
        "words", F.posexplode_outer("words").alias("at", "word")
    )
    bigram_hash = F.xxhash64(
        "word", F.coalesce(F.get("words", F.col("at") + 1), F.lit(""))
    )
    ngrams = words.select(
        F.explode(F.array(F.xxhash64("word"), bigram_hash)).alias("phrase")
    )

    n_phrases = phrases.count()
    n_occurrences = F.count("*").alias("n_uses")
    if n_phrases <= _MAX_BROADCAST_PHRASES:
        phrase_counts = (
            ngrams.join(F.broadcast(phrases), "phrase", "left_semi")
            .groupBy("phrase")
            .agg(n_occurrences)
        )
    else:
        phrase_counts = (
            ngrams.groupBy("phrase")
            .agg(n_occurrences)
            .join(phrases, "phrase", "left_semi")
        )
    return materialize(phrase_counts, "phrase-uses")
