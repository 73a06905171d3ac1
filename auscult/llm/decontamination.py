"""Find benchmark items in training documents by BM25 retrieval and n-gram verification.

Terms are lowercased, NFKD-normalized words without punctuation. Any Unicode space separates words,
and each Chinese or Japanese character is its own word. Items are indexed in parts of at most
``PART_WORDS`` terms with 50% overlap, so an excerpt of half that length covers half of some part.
Documents are split into passages twice as long, also with 50% overlap, so a quoted part is fully
contained in some passage. Each passage is used as a query, and each retrieved item is verified
against the whole document. The index is broadcast to avoid shuffling the documents.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.llm.arrays import lengths_to_offsets, distinct, find
from auscult.llm.frames import (
    PortableBroadcast,
    wrap_in_struct,
    make_text_udf,
    store,
    sanitize_text,
)
from auscult.llm.wand import BlockMaxIndex
from auscult.llm.words import Words

PART_WORDS = 64

# Unicode whitespace, and scripts written without spaces between words.
_WHITESPACE_PATTERN = r"[\pZ\x85]"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]\pM*"
_LEAK_METRICS = ("score", "question_overlap", "answer_overlap")
_LEAKS_SCHEMA = f"ARRAY<STRUCT<item_id: BIGINT, {', '.join(f'{name}: DOUBLE' for name in _LEAK_METRICS)}>>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage must reach ``score``, as a fraction of an item part's BM25 score against itself.
    Matching n-grams of ``ngram`` terms must then cover ``item_overlap`` of the item, or
    ``part_overlap`` of either any ``excerpt_words`` consecutive terms or a question or answer of
    at least ``part_words`` terms. For items longer than ``ngram``, an n-gram may skip one
    substituted, inserted or deleted term. Items with fewer than ``item_words`` terms are ignored
    because they match by chance.
    """

    score: float = 0.4
    ngram: int = 8
    item_overlap: float = 0.5
    part_overlap: float = 0.8
    part_words: int = 13
    item_words: int = 5
    excerpt_words: int = 40

    def holds_for(self, question_mask: np.ndarray, answer_mask: np.ndarray) -> bool:
        """Check whether an item's term coverage masks meet any overlap threshold."""
        long_parts = (
            part
            for part in (question_mask, answer_mask)
            if len(part) >= self.part_words
        )
        has_part_match = any(part.mean() >= self.part_overlap for part in long_parts)
        item_mask = np.concatenate([question_mask, answer_mask])
        width = self.excerpt_words
        prefix_sums = lengths_to_offsets(item_mask)
        has_excerpt_match = (
            (prefix_sums[width:] - prefix_sums[:-width]) / width >= self.part_overlap
        ).any()
        return (
            has_part_match or has_excerpt_match or item_mask.mean() >= self.item_overlap
        )


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split ``text`` into question and answer. The last of multiple sentences is the answer."""
    text = sanitize_text()
    answer = F.regexp_extract(text, r"(?s)^.*[.?!:]\s+(\S.*)$", 1)
    question = F.left(text, F.length(text) - F.length(answer))
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_words: int = 2_000_000,
) -> DataFrame:
    """Add ``leaks``: the ``items`` (``item_id``, ``question``, ``answer``) found in each document.

    Each leak has ``item_id``, its best ``score``, ``question_overlap`` and ``answer_overlap``. An
    overlap is null if its question or answer is empty. The array is sorted, and is empty for
    clean, null or empty text and for an empty benchmark. Duplicate documents get the same result,
    items are deduplicated, and a null question or answer is treated as empty.

    Each index shard holds about ``index_words`` terms, which bounds the broadcast size. A larger
    benchmark takes one pass over the documents per shard, with the same statistics and result.
    """
    benchmark = _Benchmark(items, rule)
    df = wrap_in_struct(docs, leaks=F.array().cast(_LEAKS_SCHEMA))
    num_shards = math.ceil(benchmark.words / index_words)
    for shard in range(num_shards):
        if search_udf := benchmark.searcher(docs.sparkSession, shard, num_shards):
            shard_leaks = search_udf(sanitize_text("row.text"))
            df = df.withColumn("leaks", F.sort_array(F.concat("leaks", shard_leaks)))
            df = store(df) if shard < num_shards - 1 else df
    return df.select(
        F.col("row").withField("leaks", F.col("leaks")).alias("row")
    ).select("row.*")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents flagged by ``find_leaks``, preserving all input columns."""
    checked_df = find_leaks(wrap_in_struct(docs, text=F.col("text")), items, rule)
    return checked_df.where(F.size("leaks") == 0).select("row.*")


class _Benchmark:
    """Benchmark items stored as term hashes, with global BM25 statistics."""

    def __init__(self, items: DataFrame, rule: LeakRule):
        hash_terms_udf = make_text_udf(_hash_terms, "ARRAY<BIGINT>")
        question, answer = (
            hash_terms_udf(sanitize_text(name)) for name in ("question", "answer")
        )
        num_half_parts = 2 * F.ceil(F.size("terms") / PART_WORDS)

        def slice_part(part_number: Column) -> Column:
            start, end = (
                F.floor(n * F.size("terms") / num_half_parts)
                for n in (part_number - 1, part_number + 1)
            )
            return F.slice("terms", start + 1, end - start)

        self._rule = rule
        self._items = store(
            items.select("item_id", question.alias("question"), answer.alias("answer"))
            .distinct()
            .selectExpr(
                "item_id",
                "concat(question, answer) AS terms",
                "size(question) AS asked",
            )
            .where(F.size("terms") >= max(rule.item_words, 1))
            .withColumn(
                "parts",
                F.transform(F.sequence(F.lit(1), num_half_parts - 1), slice_part),
            )
        )
        totals_df = self._items.selectExpr(
            "sum(size(flatten(parts)))", "sum(size(parts))"
        )
        word_count, self._parts = totals_df.first()
        self.words = word_count or 0
        part_terms = F.flatten(
            F.transform("parts", lambda terms: F.array_distinct(terms))
        )
        self._frequencies = store(
            self._items.select(F.explode(part_terms).alias("term"))
            .groupBy("term")
            .count()
        )

    def searcher(
        self, spark: SparkSession, shard: int, num_shards: int
    ) -> Callable[[Column], Column] | None:
        """Return a UDF that finds the shard's items in a text, or ``None`` for an empty shard."""
        shard_df = self._items.where(
            F.pmod(F.xxhash64("item_id", "terms"), F.lit(num_shards)) == shard
        )
        items = shard_df.toArrow()
        if not len(items):
            return None
        shard_terms_df = shard_df.select(F.explode("terms").alias("term")).distinct()
        counts = (
            self._frequencies.join(shard_terms_df, "term").toArrow().sort_by("term")
        )
        doc_freqs = counts["count"].to_numpy()
        idf = np.log(1 + (self._parts - doc_freqs + 0.5) / (doc_freqs + 0.5))
        parts = list(pc.list_flatten(items["parts"]).to_numpy())
        index = BlockMaxIndex(
            parts, counts["term"].to_numpy(), idf, self.words / self._parts
        )
        broadcast_searcher = PortableBroadcast(
            spark, _LeakSearcher(index, items, self._rule)
        )
        return make_text_udf(
            lambda texts: broadcast_searcher.value.leaks(texts), _LEAKS_SCHEMA
        )


class _SkipGramHasher:
    """Hashes every subsequence of ``width`` terms in a sliding window of ``span`` terms."""

    def __init__(self, width: int, span: int):
        self._picks = np.array(list(combinations(range(span), width)))
        factors = (
            np.random.default_rng(0).integers(1 << 63, size=width, dtype=np.uint64) * 2
            + 1
        )
        self._factors = np.zeros((len(self._picks), span), np.uint64)
        np.put_along_axis(self._factors, self._picks, factors, axis=1)

    def hashes(self, terms: np.ndarray) -> np.ndarray:
        span = self._factors.shape[1]
        if len(terms) < span:
            return np.empty(0, np.uint64)
        return (
            sliding_window_view(terms.view(np.uint64), span) @ self._factors.T
        ).ravel()

    def covered(self, terms: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the terms covered by a skip-gram whose hash is in ``sorted_hashes``."""
        matches = np.flatnonzero(find(sorted_hashes, self.hashes(terms)) >= 0)
        starts, pattern_indices = np.divmod(matches, len(self._picks))
        mask = np.zeros(len(terms), bool)
        mask[starts[:, None] + self._picks[pattern_indices]] = True
        return mask


class _LeakSearcher:
    def __init__(self, index: BlockMaxIndex, items: pa.Table, rule: LeakRule):
        self._index, self._rule = index, rule
        self._item_of_part = pc.list_parent_indices(
            items["parts"].combine_chunks()
        ).to_pylist()
        self._ids = items["item_id"].to_pylist()
        self._asked = items["asked"].to_pylist()
        self._terms = list(items["terms"].to_numpy())
        # Hashers keyed by span. Only the longest span allows a skipped term.
        self._runs = {
            n: _SkipGramHasher(min(n, rule.ngram), n) for n in range(1, rule.ngram + 2)
        }

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = _terms(texts)
        hashes = words.vocabulary_hashes()
        leaks_per_doc = [
            list(self._verify(hashes[words.codes[start:end]], scores)) if scores else []
            for (start, end), scores in zip(
                pairwise(words.bounds), self._retrieve(words, hashes)
            )
        ]
        fields = {"item_id": pa.int64(), **dict.fromkeys(_LEAK_METRICS, pa.float64())}
        return pa.array(leaks_per_doc, pa.list_(pa.struct(fields)))

    def _retrieve(self, words: Words, hashes: np.ndarray) -> list[dict[int, float]]:
        """Return each item's best above-threshold score per document, across passages and parts."""
        terms = self._index.term_numbers(hashes)[words.codes]
        positions = np.flatnonzero(terms >= 0)
        terms = terms[positions]
        doc_indices = words.owners()[positions]
        offsets = lengths_to_offsets(np.maximum((words.counts() - 1) // PART_WORDS, 1))
        first_passage = offsets[doc_indices]
        last_passage = offsets[doc_indices + 1] - 1
        current_passage = (
            first_passage + (positions - words.bounds[doc_indices]) // PART_WORDS
        )
        passages = np.concatenate(
            [
                np.maximum(current_passage - 1, first_passage),
                np.minimum(current_passage, last_passage),
            ]
        )
        queries = distinct(passages << 32 | np.tile(terms, 2))
        hits = self._index.search(queries >> 32, queries & 0xFFFFFFFF, self._rule.score)

        passage_to_doc = np.repeat(
            np.arange(len(offsets) - 1), np.diff(offsets)
        ).tolist()
        best_scores = [{} for _ in range(len(offsets) - 1)]
        for passage, part, score in hits:
            scores = best_scores[passage_to_doc[passage]]
            item = self._item_of_part[part]
            scores[item] = max(score, scores.get(item, 0))
        return best_scores

    def _verify(
        self, doc_terms: np.ndarray, scores: dict[int, float]
    ) -> Iterator[tuple]:
        """Yield candidates that pass the overlap check, reusing the document's sorted n-grams."""
        ngrams = {}
        for item, score in scores.items():
            terms = self._terms[item]
            span = min(self._rule.ngram + 1, len(terms))
            if span not in ngrams:
                doc_span = min(span, max(len(doc_terms), self._rule.ngram))
                ngrams[span] = self._runs[doc_span].hashes(doc_terms)
                ngrams[span].sort()
            masks = np.split(
                self._runs[span].covered(terms, ngrams[span]), [self._asked[item]]
            )
            if self._rule.holds_for(*masks):
                overlaps = (float(mask.mean()) if len(mask) else None for mask in masks)
                yield self._ids[item], score, *overlaps


def _terms(texts: pa.Array) -> Words:
    words = Words.of(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD"))
    for pattern, replacement in (
        (_WHITESPACE_PATTERN, " "),
        (r"[^\pL\pM\pN ]+", ""),
        (_UNSPACED_SCRIPT_PATTERN, r" \0 "),
    ):
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    return words.resplit(normalized)


def _hash_terms(texts: pa.Array) -> pa.Array:
    words = _terms(texts)
    return pa.ListArray.from_arrays(words.bounds, words.hashes())
