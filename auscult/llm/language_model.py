"""Score documents by the masked pseudo-likelihood of a network trained on the whole corpus.

A token is a lowercased word with trailing punctuation removed. The most frequent tokens each get
their own network *unit* (token class). The rest are bucketed into units by suffix and split the
unit's probability in proportion to their corpus counts. Frequent token counts are broadcast;
rare token counts stay in a table that is joined to the documents containing them.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.llm.arrays import find
from auscult.llm.bloom import build_duplicate_key_filter
from auscult.llm.frames import (
    PortableBroadcast,
    wrap_in_struct,
    make_text_udf,
    store,
    sanitize_text,
)
from auscult.llm.window_network import WindowNetwork
from auscult.llm.words import Words, pieces, hash_strings
from auscult.operators.joins import join_lookup

_BATCH_BYTES = 5 << 20
_SCORING_BATCH_SIZE = 4096
# Replica weights are summed in fixed point with this step, so the sum is order-independent.
_WEIGHT_STEP = 2.0**-20
# Fixed-point step for summing the log counts of a document's rare tokens, for the same reason.
_LOG_STEP = 2.0**-30
_SCORE_SCHEMA = "n BIGINT, sum DOUBLE, rare ARRAY<BIGINT>"


@dataclass(frozen=True)
class TrainingSchedule:
    """Settings for distributed training.

    Documents are hashed into shards of about ``shard_tokens`` tokens. An epoch has ``syncs``
    rounds; each trains one replica per shard on a subset of shards, then averages the weights.
    Every token is used once per epoch, and the result is independent of input partitioning.
    """

    epochs: int = 1
    syncs: int = 4
    shard_tokens: int = 500_000
    minibatch: int = 4096
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Sorted ``hashes`` of frequent tokens, with their ``units`` and within-unit log-probabilities.

    ``single_log_shares`` holds the log-probability of a token seen once, for each suffix unit.
    """

    hashes: np.ndarray
    units: np.ndarray
    log_shares: np.ndarray
    single_log_shares: np.ndarray
    unit_counts: np.ndarray

    def encode(self, tokens: Words) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each token's unit and within-unit log-probability, and each text's rare tokens.

        Rare tokens are assumed to have a count of 1; their actual counts must be applied later.
        """
        hashes = tokens.vocabulary_hashes()
        indices = find(self.hashes, hashes)
        known = indices >= 0
        units = np.empty(len(indices), np.int32)
        log_shares = np.empty(len(indices))
        units[known], log_shares[known] = (
            self.units[indices[known]],
            self.log_shares[indices[known]],
        )
        suffix_units = _assign_suffix_units(
            tokens.vocabulary.filter(~known), len(self.single_log_shares)
        )
        units[~known], log_shares[~known] = (
            suffix_units,
            self.single_log_shares[suffix_units],
        )
        rare_idx = np.flatnonzero(~known[tokens.codes])
        rare_tokens = pa.ListArray.from_arrays(
            rare_idx.searchsorted(tokens.bounds), hashes[tokens.codes[rare_idx]]
        )
        return units[tokens.codes], log_shares[tokens.codes], rare_tokens


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its vocabulary.

    ``rare_counts`` holds each out-of-vocabulary ``token`` and its count ``n``, or is None if the
    vocabulary covers the corpus.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray
    rare_counts: DataFrame | None

    def partial_scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count, score (assuming rare counts of 1) and rare tokens."""
        tokens = _tokenize(texts)
        units, log_probs, rare_tokens = self.vocabulary.encode(tokens)
        windows = self.network.windows(units, tokens.owners())
        for start in range(0, len(units), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            log_probs[batch] += self.network.log_chances(
                self.weights, windows[batch], units[batch]
            )
        columns = [tokens.counts(), tokens.sums(log_probs), rare_tokens]
        return pa.StructArray.from_arrays(columns, ["n", "sum", "rare"])


def train_language_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    schedule: TrainingSchedule = TrainingSchedule(),
    vocabulary_size: int = 500_000,
) -> LanguageModel:
    """Count the tokens in ``docs`` and train the network on all of them.

    Every token has an exact count. The ``vocabulary_size`` most frequent tokens, and at least those
    with their own unit, are broadcast; this setting does not affect scores. The rest stay in a
    scratch table, so the model must be used within the ``scratch_scope`` in which it was trained.
    Null and empty texts are ignored, duplicate rows count each time, and a corpus with no tokens
    leaves the network at its initial weights.
    """
    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("key"), sanitize_text().alias("text")
    )
    vocabulary, rare_counts = _count_tokens(texts, network.units, vocabulary_size)
    weights = network.initial_weights(vocabulary.unit_counts, schedule.seed)
    shards_per_sync = math.ceil(
        vocabulary.unit_counts.sum() / (schedule.syncs * schedule.shard_tokens)
    )
    broadcast_vocab = PortableBroadcast(docs.sparkSession, vocabulary)
    weighted_texts = _with_duplicate_counts(texts)
    for epoch in range(schedule.epochs if shards_per_sync else 0):
        shuffle_key = F.xxhash64("key", F.lit(schedule.seed), F.lit(epoch))
        shard = F.pmod(shuffle_key, F.lit(shards_per_sync * schedule.syncs))
        sharded = weighted_texts.select(
            shard.alias("shard"), shuffle_key.alias("order"), "text", "count"
        )
        for sync_round in range(schedule.syncs):
            round_texts = sharded.where(F.col("shard") % schedule.syncs == sync_round)
            weights = _train_replicas(
                round_texts, broadcast_vocab, network, weights, schedule
            )
    return LanguageModel(vocabulary, network, weights, rare_counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity``.

    ``log_likelihood`` sums each token's log-probability given its left and right context. A null
    or blank text has 0 tokens, a log-likelihood of 0 and a null perplexity. Unseen tokens are
    treated as having a count of 1. No shuffle is needed if the model has no rare tokens.
    """
    broadcast_model = PortableBroadcast(
        docs.sparkSession, replace(model, rare_counts=None)
    )
    score_udf = make_text_udf(
        lambda texts: broadcast_model.value.partial_scores(texts), _SCORE_SCHEMA
    )
    scored = wrap_in_struct(docs, score=score_udf(sanitize_text()))
    if model.rare_counts is not None:
        scored = _with_rare_counts(scored, model.rare_counts)
    row = (
        F.col("row")
        .withField("n_tokens", F.col("score.n"))
        .withField("log_likelihood", F.col("score.sum"))
        .withField("pseudo_perplexity", F.exp(-F.try_divide("score.sum", "score.n")))
    )
    return scored.select(row.alias("row")).select("row.*")


def _with_rare_counts(scored: DataFrame, rare_counts: DataFrame) -> DataFrame:
    """Add the log counts of each document's rare tokens to its partial score."""
    # Row ids distinguish duplicate rows; materializing them keeps them stable across scans.
    scored = store(scored.withColumn("number", F.monotonically_increasing_id()))
    occurrences = scored.select("number", F.explode("score.rare").alias("token"))
    quantized_log_count = F.rint(F.log("n") / _LOG_STEP).cast("bigint")
    # Skip tokens with a count of 1, since log(1) = 0.
    corrections = (
        join_lookup(occurrences, rare_counts.where("n > 1"), ["token"], small=False)
        .groupBy("number")
        .agg((F.sum(quantized_log_count) * _LOG_STEP).alias("gain"))
    )
    total = F.col("score.sum") + F.coalesce("gain", F.lit(0.0))
    score = F.struct("score.n", total.alias("sum"))
    return scored.join(corrections.hint("merge"), "number", "left").select(
        "row", score.alias("score")
    )


def _tokenize(texts: pa.Array) -> Words:
    """Tokenize ``texts``. The resulting vocabulary may contain duplicate entries."""
    words = Words.of(texts)
    lowered = pc.utf8_lower(words.vocabulary)
    stripped = pc.ascii_rtrim(lowered, ".,;:!?")
    return Words(
        pc.if_else(pc.equal(stripped, ""), lowered, stripped), words.codes, words.bounds
    )


def _assign_suffix_units(tokens: pa.Array, num_suffix_units: int) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(tokens, -2).dictionary_encode()
    units = (hash_strings(suffixes.dictionary) % num_suffix_units).astype(np.int32)
    return units[suffixes.indices.to_numpy()]


def _count_tokens(
    texts: DataFrame, num_units: int, vocabulary_size: int
) -> tuple[Vocabulary, DataFrame | None]:
    """Return the vocabulary of the most frequent tokens and the counts of any remaining tokens."""
    num_suffix_units = num_units // 4

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["text"], _BATCH_BYTES):
                tokens = _tokenize(batch["text"][chunk])
                tokens = tokens.respelled(tokens.vocabulary)
                n = np.bincount(tokens.codes, minlength=len(tokens.vocabulary))
                columns = [
                    tokens.vocabulary_hashes(),
                    _assign_suffix_units(tokens.vocabulary, num_suffix_units),
                    n,
                ]
                yield pa.record_batch(columns, ["token", "ending", "n"]).filter(n > 0)

    counts = store(
        texts.select("text")
        .mapInArrow(count_partition, "token BIGINT, ending INT, n BIGINT")
        .groupBy("token", "ending")
        .agg(F.sum("n").alias("n"))
    )
    top_tokens = _get_top_tokens(
        counts, max(vocabulary_size, num_units - num_suffix_units)
    )
    hashes, units, n = (column.to_numpy().copy() for column in top_tokens.columns)
    rare_totals = -np.bincount(units, n, num_suffix_units).astype(float)
    for suffix_unit, token_count in counts.groupBy("ending").agg(F.sum("n")).collect():
        rare_totals[suffix_unit] += token_count

    num_token_units = min(len(units), num_units - num_suffix_units)
    units[:num_token_units] = num_suffix_units + np.arange(num_token_units)
    unit_counts = np.bincount(units, n, num_units) + np.pad(
        rare_totals, (0, num_units - num_suffix_units)
    )
    # Add a pseudocount to each suffix unit to reserve probability for an unseen token.
    totals = unit_counts + (np.arange(num_units) < num_suffix_units)
    single_log_shares = np.log(1 / totals[:num_suffix_units])
    order = np.argsort(hashes)
    log_shares = np.log(n / totals[units])
    vocabulary = Vocabulary(
        hashes[order], units[order], log_shares[order], single_log_shares, unit_counts
    )
    if not rare_totals.any():
        return vocabulary, None
    min_count, last_hash = int(n[-1]), int(hashes[-1])
    is_rare = (F.col("n") < min_count) | (
        (F.col("n") == min_count) & (F.col("token") > last_hash)
    )
    return vocabulary, counts.where(is_rare).select("token", "n")


def _get_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return the ``limit`` most frequent tokens.

    A log-scale histogram first prunes the long tail, which would overload the final task.
    """
    magnitude = F.floor(F.log2("n"))
    cumulative_count = 0
    min_magnitude = 0
    for min_magnitude, bin_count in sorted(
        counts.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + bin_count) >= limit:
            break
    return (
        counts.where(magnitude >= min_magnitude)
        .orderBy(F.desc("n"), "token")
        .limit(limit)
        .toArrow()
    )


def _with_duplicate_counts(texts: DataFrame) -> DataFrame:
    """Collapse duplicate rows into one row with a ``count`` to avoid shard skew.

    Copies with distinct ids spread across shards, but identical rows would all hash to one.
    """
    candidates, unique = build_duplicate_key_filter(texts, "key").split(texts, "key")
    deduplicated = store(candidates.groupBy("key", "text").count())
    return deduplicated.union(unique.withColumn("count", F.lit(1)))


def _train_replicas(
    round_texts: DataFrame,
    broadcast_vocab: PortableBroadcast,
    network: WindowNetwork,
    weights: np.ndarray,
    schedule: TrainingSchedule,
) -> np.ndarray:
    """Train one replica per shard, starting from ``weights``, and return the averaged weights."""

    def iter_minibatches(
        shard: pa.Table,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        rng = np.random.default_rng(shard["shard"][0].as_py())
        texts = shard["text"].combine_chunks()
        duplicate_counts = shard["count"].to_numpy()
        for chunk in pieces(texts, _BATCH_BYTES):
            tokens = _tokenize(texts[chunk])
            (units, *_), doc_indices = (
                broadcast_vocab.value.encode(tokens),
                tokens.owners(),
            )
            windows = network.windows(units, doc_indices)
            counts = duplicate_counts[chunk][doc_indices]
            if num_batches := math.ceil(len(units) / schedule.minibatch):
                for batch in np.array_split(rng.permutation(len(units)), num_batches):
                    yield windows[batch], units[batch], counts[batch]

    def train_shard(shard: pa.Table) -> pa.Table:
        batches = iter_minibatches(shard.sort_by("order"))
        quantized = np.rint(
            network.train(weights, batches, schedule.learning_rate) / _WEIGHT_STEP
        )
        return pa.table(
            {"place": np.arange(len(quantized)), "steps": quantized.astype(np.int64)}
        )

    mean_weights = store(
        round_texts.groupBy("shard")
        .applyInArrow(train_shard, "place BIGINT, steps BIGINT")
        .groupBy("place")
        .agg(
            (F.sum("steps") / F.count("*") * _WEIGHT_STEP).cast("float").alias("weight")
        )
    ).toArrow()
    return (
        mean_weights.sort_by("place")["weight"].to_numpy()
        if len(mean_weights)
        else weights
    )
