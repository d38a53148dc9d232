"""Detect benchmark contamination in training text.

Benchmark items are indexed for BM25 using word trigrams as terms, ignoring case and punctuation. A question shorter
than a trigram is a single term, and in scripts without spaces each character counts as a word. Every passage of every
document is run as a query. All items above a score threshold are retrieved, then verified by the overlap of their
question and answer with the passage. The search runs map-side, so documents are not shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from catalogwatch.llm import arrays
from catalogwatch.llm.arrays import Texts, Tokens, ngram_hashes
from catalogwatch.llm.bm25 import Bm25Index, CollectionStats
from catalogwatch.llm.documents import DOC_KEY, select_keyed_text, nest_with_key
from catalogwatch.operators.joins import lookup
from catalogwatch.sources.filesystem import FileSystem, task_file_system
from catalogwatch.sources.workspace import materialize, new_scratch_path

INDEX_BYTES = 4 << 20

_WORDS_PER_TERM = 3
_TERMS_PER_ENTRY = 32
_CHUNK_BYTES = 256 << 10
_BATCHES_PER_LOAD = 32
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)
# Common words tend to be short in every language, so length is a proxy for rarity.
_DISTINCTIVE_WORD = re.compile(r"\w{6}|\d")
_WORDS_BEFORE_ANSWER = 8
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_LEAK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", *DOC_KEY, "item_id"], pa.int64()),
        **dict.fromkeys(["score", "question_overlap", "answer_overlap"], pa.float64()),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a passage leaks a benchmark item.

    The item must be retrieved with at least ``min_score``, which takes about five words unique to that item. An item
    that is short or mostly a shared template only needs ``min_copy_share`` times the score of an exact copy, if that
    is lower. The passage must then contain one of the following:

    - ``min_run`` consecutive words of the question or the answer.
    - The full question. A question shorter than ``min_words`` may be a common phrase, so it must also be followed by
      its answer, make up most of the document, or contain a long word or a number and be quoted verbatim.
    - At least the fraction ``min_overlap`` of both the question's terms and its rarest terms. If the match is a single
      contiguous run, such as a boilerplate prefix, the answer must follow it.

    Passages are ``passage_words`` words long and overlap by half. To verify an item that might not fit in one passage,
    the passage is extended by the item's length on both sides.
    """

    min_score: float = 2.5
    min_overlap: float = 0.5
    min_run: int = 13
    passage_words: int = 256
    min_copy_share: float = 0.9
    min_words: int = 6


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per input row and leaked item, with the metrics of the best matching passage.

    ``items`` has an integer ``item_id``, a ``question`` and an optional ``answer``. The result has ``doc_id``, the
    document key, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``; an overlap is null if that
    part has no words. Null and empty texts match nothing, duplicate items count once, and all item ids that share a
    text are reported. If either input is empty, so is the result.

    Each index holds about ``index_bytes`` of items. If several are needed, tasks build them in the shared scratch
    directory and load them from there; the results are the same, and the documents are still scanned once. A task
    processes one megabyte of text at a time, or its longest text if larger, using about 40 times that in memory.
    """
    answer = F.col("answer") if "answer" in items.columns else F.lit(None)
    parts = {
        "question": _to_valid_utf8(F.col("question")),
        "answer": _to_valid_utf8(answer),
    }
    items = items.select(
        F.col("item_id").cast("long"),
        *(text.alias(name) for name, text in parts.items()),
    )
    total_bytes = (
        items.agg(
            F.sum(F.octet_length("question") + F.octet_length("answer") + 8)
        ).first()[0]
        or 0
    )
    n_indexes = total_bytes // index_bytes + 1
    texts = select_keyed_text(docs).withColumn("text", _to_valid_utf8(F.col("text")))

    if n_indexes > 1:
        search = partial(_search_indexes, _write_indexes(items, rule, n_indexes))
    elif total_bytes and (benchmark := _Benchmark(items.collect(), rule)).build_index():
        search = benchmark.search
    else:
        return docs.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())
    return materialize(
        texts.mapInArrow(search, from_arrow_schema(_LEAK_SCHEMA)), "leaks"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, preserving all input columns."""
    return lookup(
        nest_with_key(docs),
        find_leaks(docs, items, rule).select(*DOC_KEY),
        DOC_KEY,
        "left_anti",
    ).select("row.*")


def _write_indexes(items: DataFrame, rule: LeakRule, n_indexes: int) -> list[str]:
    """Build one index per item shard on the executors, using global statistics, and return the index directories."""

    def to_benchmark(rows: pa.Table) -> _Benchmark:
        return _Benchmark(
            zip(
                *(rows[name].to_pylist() for name in ("item_id", "question", "answer"))
            ),
            rule,
        )

    def list_entries(rows: pa.Table) -> pa.Table:
        entries = chain.from_iterable(to_benchmark(rows).entries())
        terms = pa.array(
            [entry.view(np.int64) for entry in entries], pa.list_(pa.int64())
        )
        return pa.table(
            {"shard": pa.repeat(rows["shard"][0], len(terms)), "terms": terms}
        )

    # Shard by text hash so that duplicate items land in the same shard and count once.
    items = items.withColumn(
        "shard", F.pmod(F.xxhash64("question", "answer"), F.lit(n_indexes))
    )
    shards = items.repartition(n_indexes, "shard").groupBy("shard")
    entries = materialize(
        shards.applyInArrow(list_entries, "shard long, terms array<long>"), "entries"
    )
    n_entries, mean_length = entries.agg(F.count("*"), F.avg(F.size("terms"))).first()
    postings = entries.select(
        "shard", F.explode(F.array_distinct("terms")).alias("term")
    )
    counts = postings.groupBy("shard", "term").count()
    counts = counts.select(
        "shard",
        "term",
        F.sum("count").over(Window.partitionBy("term")).alias("n_holders"),
    )

    def build_shard_index(rows: pa.Table, terms: pa.Table) -> pa.Table:
        benchmark = to_benchmark(rows)
        order = np.argsort(terms["term"].to_numpy().view(np.uint64))
        statistics = CollectionStats(
            n_entries, mean_length, terms["n_holders"].to_numpy()[order]
        )
        data = (
            cloudpickle.dumps(benchmark) if benchmark.build_index(statistics) else b""
        )
        starts = np.arange(0, len(data), _CHUNK_BYTES)
        chunks = pa.array(
            [data[start : start + _CHUNK_BYTES] for start in starts], pa.binary()
        )
        return pa.table(
            {
                "shard": pa.repeat(rows["shard"][0], len(starts)),
                "start": starts,
                "piece": chunks,
            }
        )

    folder = new_scratch_path(items.sparkSession, "indexes")
    indexes = shards.cogroup(counts.groupBy("shard")).applyInArrow(
        build_shard_index, "shard long, start long, piece binary"
    )
    indexes.write.partitionBy("shard").parquet(folder)
    fs = FileSystem(items.sparkSession, folder)
    return [
        fs.qualified(f"{folder}/{name}")
        for name in fs.names_in(folder)
        if name.startswith("shard=")
    ]


def _read_index(folder: str) -> "_Benchmark":
    fs, path = task_file_system(folder)
    chunks = pq.read_table(path, filesystem=fs, partitioning=None).sort_by("start")[
        "piece"
    ]
    return cloudpickle.loads(Texts.of(chunks).data)


def _search_indexes(
    folders: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each group of document batches against every index in turn, keeping only one index in memory."""
    for batch_group in batched(
        arrays.split_batches(batches, "text"), _BATCHES_PER_LOAD
    ):
        for folder in folders:
            yield from _read_index(folder).search(iter(batch_group))


def _to_valid_utf8(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def _words(texts: pa.Array) -> Tokens:
    """Tokenize texts into lowercase runs of letters and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    segmented = Texts.of(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    )
    return arrays.word_tokens(segmented, _IS_WORD_BYTE.take(segmented.data))


def _hash_terms(part: np.ndarray) -> np.ndarray:
    return ngram_hashes(part, min(_WORDS_PER_TERM, len(part)))


class _Overlap(NamedTuple):
    """Term overlap between a question or answer and a passage.

    ``found`` is a mask of the matched terms, ``runs`` holds the length in words of each consecutive match, and
    ``ends`` holds the end position of each occurrence of the last matched term.
    """

    found: np.ndarray
    runs: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, part: np.ndarray, codes: np.ndarray, span: range) -> "_Overlap":
        width = min(_WORDS_PER_TERM, len(part))
        terms = _hash_terms(part)
        span_terms = ngram_hashes(codes[span.start : span.stop], width)
        found = np.isin(terms, span_terms)
        starts, stops = arrays.find_true_runs(found)
        ends = (
            np.flatnonzero(np.isin(span_terms, terms[found][-1:])) + span.start + width
        )
        return cls(found, stops - starts + width - 1, ends)

    @property
    def share(self) -> float | None:
        return float(self.found.mean()) if len(self.found) else None


def _passage_rank_key(
    figures: tuple[float, float | None, float | None],
) -> tuple[float, float, float]:
    """Return a sort key that ranks passages by question overlap, then answer overlap, then score."""
    score, question_overlap, answer_overlap = figures
    return question_overlap or 0, answer_overlap or 0, score


def _build_index_entries(
    parts: Iterable[np.ndarray], run_words: int
) -> list[np.ndarray]:
    """Split an item's terms into index entries so that every run of ``run_words`` words is contained in one entry.

    BM25 length normalization penalizes long entries, so a question indexed together with a long answer could be
    quoted in full and still not be retrieved.
    """
    question, answer = parts
    parts = [
        terms
        for terms in (_hash_terms(question), ngram_hashes(answer, _WORDS_PER_TERM))
        if len(terms)
    ]
    if 0 < sum(map(len, parts)) <= _TERMS_PER_ENTRY:
        return [np.concatenate(parts)]
    overlap = max(run_words - _WORDS_PER_TERM, 0)
    size = max(_TERMS_PER_ENTRY, 2 * overlap)
    return [
        terms[i : i + size]
        for terms in parts
        for i in range(0, max(len(terms) - overlap, 1), size - overlap)
    ]


class _Benchmark:
    """A BM25 index of benchmark items, plus the data needed to verify matches. Serialized and sent to executors."""

    def __init__(self, items: Iterable[tuple[int | None, str, str]], rule: LeakRule):
        ids_by_text = defaultdict(set)
        for item_id, *text in items:
            ids_by_text[tuple(text)].add(item_id)
        texts = sorted(ids_by_text)
        words = _words(pa.array([part for text in texts for part in text]))
        self._rule = rule
        self._ids = [list(ids_by_text[text]) for text in texts]
        self._codes = words.codes
        self._bounds = words.firsts
        lengths = np.diff(words.firsts)[::2]
        self._widths = sorted(
            {_WORDS_PER_TERM, *lengths.clip(max=_WORDS_PER_TERM).tolist()} - {0}
        )
        short_questions = {
            item: texts[item][0].strip()
            for item in np.flatnonzero(lengths < rule.min_words).tolist()
        }
        self._quotes = {
            item: text
            for item, text in short_questions.items()
            if _DISTINCTIVE_WORD.search(text)
        }

    def entries(self) -> list[list[np.ndarray]]:
        return [
            _build_index_entries(self._parts(item), self._rule.min_run)
            for item in range(len(self._ids))
        ]

    def build_index(self, statistics: CollectionStats | None = None) -> bool:
        """Build the index used by :meth:`search`. Return False if there are no terms to index."""
        entries = self.entries()
        if not any(entries):
            return False
        self._owners = np.repeat(np.arange(len(entries)), list(map(len, entries)))
        self._index = Bm25Index(list(chain.from_iterable(entries)), statistics)
        self._boosts, self._weak_copies = np.ones(len(self._owners)), defaultdict(list)
        self._boost_weak_entries(entries)
        return True

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            best, words = {}, _words(batch["text"])
            get_overlap = lru_cache(1024)(partial(self._overlap_in, words.codes))
            is_quoted = lru_cache(1024)(partial(self._is_quoted, batch["text"]))
            for row, passage, terms in self._queries(words):
                document = range(*words.firsts[row : row + 2])
                for item, score in self._retrieved(terms).items():
                    spans = enumerate(self._stretches(item, passage, document))
                    question, answer = (
                        get_overlap(item, part_index, span)
                        for part_index, span in spans
                    )
                    if self._gives_away(
                        item, question, answer, words.codes, document
                    ) or is_quoted(item, row):
                        metrics = (score, question.share, answer.share)
                        best[row, item] = max(
                            best.get((row, item), metrics),
                            metrics,
                            key=_passage_rank_key,
                        )
            leaks = [
                (row, item_id, *metrics)
                for (row, item), metrics in best.items()
                for item_id in self._ids[item]
            ]
            if leaks:
                rows, *columns = zip(*leaks)
                yield pa.record_batch(
                    [*batch.select(["doc_id", *DOC_KEY]).take(list(rows)), *columns],
                    schema=_LEAK_SCHEMA,
                )

    def _parts(self, item: int) -> tuple[np.ndarray, np.ndarray]:
        question_start, answer_start, end = self._bounds[2 * item : 2 * item + 3]
        return self._codes[question_start:answer_start], self._codes[answer_start:end]

    def _boost_weak_entries(self, entries: list[list[np.ndarray]]) -> None:
        """Boost low-scoring entries so that ``min_copy_share`` times an exact copy's score reaches ``min_score``."""
        offset = 0
        for item, item_entries in enumerate(entries):
            for entry, terms in self._copies(
                item, dict(enumerate(item_entries, offset))
            ):
                boost = self._rule.min_score / (
                    self._rule.min_copy_share * self._index.score(entry, terms)
                )
                if boost > 1:
                    self._boosts[entry] = max(self._boosts[entry], boost)
                    self._weak_copies[entry].append(terms)
            offset += len(item_entries)
        self._index.boost(self._boosts)

    def _copies(
        self, item: int, entries: dict[int, np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each entry with the terms it shares with an exact copy of the question or the answer.

        Answers too short to count as a leak are skipped. So are entries with none of the copy's rarest terms,
        because the template text alone would fully match them.
        """
        for part, min_length in zip(
            self._parts(item), (1, max(self._rule.min_run, _WORDS_PER_TERM))
        ):
            if len(part) < min_length:
                continue
            terms = self._index.known_terms(_hash_terms(part))[1]
            copy_terms = set(terms.tolist())
            max_idf = self._index.idf[terms].max()
            for entry, hashes in entries.items():
                shared_terms = list(
                    copy_terms.intersection(self._index.known_terms(hashes)[1].tolist())
                )
                if shared_terms and self._index.idf[shared_terms].max() == max_idf:
                    yield entry, np.array(shared_terms)

    def _queries(self, words: Tokens) -> Iterator[tuple[int, range, np.ndarray]]:
        """Yield the row, word positions and indexed terms of each passage that has a WAND pivot.

        This is the first step of WAND, vectorized over all passages: a query has no results if the sum of its terms'
        upper bounds is below the threshold.
        """
        stride = max(self._rule.passage_words // 2, 1)
        n_passages = -(-np.diff(words.firsts) // stride)
        rows = np.repeat(np.arange(len(n_passages)), n_passages)
        starts = words.firsts[rows] + stride * arrays.ranges(
            np.zeros_like(n_passages), n_passages
        )
        stops = np.minimum(starts + 2 * stride, words.firsts[rows + 1])

        by_width, upper_bounds = [], np.zeros(len(rows))
        for width in self._widths:
            positions, terms = self._index.known_terms(ngram_hashes(words.codes, width))
            term_starts = np.searchsorted(positions, starts)
            term_stops = np.searchsorted(positions, stops - width, "right").clip(
                min=term_starts
            )
            prefix_sums = np.append(0, np.cumsum(self._index.upper_bounds[terms]))
            upper_bounds += prefix_sums[term_stops] - prefix_sums[term_starts]
            by_width.append((terms, term_starts, term_stops))
        for query in np.flatnonzero(upper_bounds >= self._rule.min_score - 1e-6):
            query_terms = [
                terms[term_starts[query] : term_stops[query]]
                for terms, term_starts, term_stops in by_width
            ]
            yield int(rows[query]), range(starts[query], stops[query]), np.concatenate(
                query_terms
            )

    def _retrieved(self, terms: np.ndarray) -> dict[int, float]:
        """Return the items that meet the score threshold, each mapped to the score of its best entry."""
        hits = self._index.search(terms, self._rule.min_score)
        return {
            int(self._owners[entry]): score
            for score, entry in sorted(
                (float(boosted / self._boosts[entry]), entry) for entry, boosted in hits
            )
            if score >= self._rule.min_score or self._holds_copy(entry, terms)
        }

    def _holds_copy(self, entry: int, terms: np.ndarray) -> bool:
        """Return whether the terms reach ``min_copy_share`` times the score of an exact copy.

        A question and its answer may share an entry and its boost, so each is checked against its own copy's score.
        """
        score = self._index.score
        min_share = self._rule.min_copy_share
        copies = self._weak_copies[entry]
        return any(
            score(entry, np.intersect1d(terms, copy)) >= min_share * score(entry, copy)
            for copy in copies
        )

    def _stretches(self, item: int, passage: range, document: range) -> Iterator[range]:
        """Yield the spans to search for the question and the answer, extended as needed to cover a long copy."""
        question_length, answer_length = map(len, self._parts(item))
        for margin in (question_length, question_length + answer_length):
            if margin <= self._rule.passage_words // 2:
                yield passage
                continue
            # Round the boundaries so the many passages of a long copy share a few spans and reuse cached overlaps.
            step = margin // 8 + 1
            start = passage.start - document.start - margin
            stop = passage.stop - document.start + margin
            yield document[max(start, 0) // step * step : -(-stop // step) * step]

    def _overlap_in(
        self, codes: np.ndarray, item: int, part_index: int, span: range
    ) -> _Overlap:
        return _Overlap.of(self._parts(item)[part_index], codes, span)

    def _is_quoted(self, texts: pa.Array, item: int, row: int) -> bool:
        return item in self._quotes and self._quotes[item] in texts[row].as_py()

    def _gives_away(
        self,
        item: int,
        question: _Overlap,
        answer: _Overlap,
        codes: np.ndarray,
        document: range,
    ) -> bool:
        rule, (question_codes, answer_codes) = self._rule, self._parts(item)
        if max([0, *question.runs, *answer.runs]) >= rule.min_run:
            return True
        if (question.share or 0) < rule.min_overlap:
            return False
        if question.share == 1:
            is_conclusive = len(question_codes) >= rule.min_words or 2 * len(
                question_codes
            ) > len(document)
        else:
            idf = self._index.idf[
                self._index.known_terms(_hash_terms(question_codes))[1]
            ]
            if question.found[idf == idf.max()].mean() < rule.min_overlap:
                return False
            is_conclusive = len(question.runs) > 1
        lookahead = (
            len(question_codes)
            - question.runs.sum()
            + _WORDS_BEFORE_ANSWER
            + len(answer_codes)
        )
        answer_spans = (
            range(end, min(end + lookahead, document.stop)) for end in question.ends
        )
        return is_conclusive or any(
            (_Overlap.of(answer_codes, codes, span).share or 0) >= rule.min_overlap
            for span in answer_spans
        )
