"""Extract suffixes from a chunk of texts and build the suffix subtree for a group of suffixes."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auscult.llm.arrays import (
    lengths_to_offsets,
    distinct,
    expand_ranges,
    find,
    pack_by_bucket,
)
from auscult.llm.words import Words, hash_windows

_LOW_HALF = (1 << 32) - 1


class Suffixes:
    """Suffixes of at least ``min_words`` words, identified by their word offset in a chunk.

    A suffix's *head* is a hash of its first ``min_words`` words, made up of a bucket id and a
    32-bit fingerprint.
    """

    def __init__(self, texts: pa.Array, min_words: int, num_buckets: int):
        self._words = Words.of(texts)
        self._min_words = min_words
        self._hashes = self._words.hashes()
        doc_starts = self._words.bounds[:-1]
        doc_ends = self._words.bounds[1:]
        self._owners, self._positions = expand_ranges(
            doc_starts, np.maximum(doc_ends - min_words + 1, doc_starts)
        )
        prefix_hashes = hash_windows(self._hashes, min_words)[self._positions]
        self._heads = ((prefix_hashes & _LOW_HALF) % num_buckets) << 32 | (
            (prefix_hashes >> 32) & _LOW_HALF
        )

    def left_contexts(self, seed: int) -> tuple[pa.Array, pa.Array]:
        """Return 8-byte (head fingerprint, preceding word hash) records, packed by bucket.

        Two distinct preceding words prove a head is left-diverse, so at most two records are
        emitted per head, regardless of its frequency. The start of a text is treated as a unique
        context, distinct even from the start of another text.
        """
        prev_hashes = self._hashes[self._positions - 1]
        is_doc_start = self._positions == self._words.bounds[self._owners]
        prev_hashes[is_doc_start] = np.random.default_rng(seed).integers(
            1 << 32, size=is_doc_start.sum()
        )
        records = self._heads << 32 | (prev_hashes & _LOW_HALF)
        order = np.argsort(records)
        heads = self._heads[order]
        records = records[order]
        is_distinct = np.ones(len(heads), bool)
        is_distinct[1:] = (heads[1:] != heads[:-1]) | (records[1:] != records[:-1])
        heads = heads[is_distinct]
        records = records[is_distinct]
        in_first_two = np.ones(len(heads), bool)
        in_first_two[2:] = (heads[2:] != heads[1:-1]) | (heads[2:] != heads[:-2])
        return pack_by_bucket(heads[in_first_two] >> 32, records[in_first_two])

    def leaves(self, heads: np.ndarray) -> dict[bytes, list[int]]:
        """Map leaf text to start positions for the suffixes with the given heads.

        Every word is followed by a space. A leaf is truncated one word before the end of the next
        leaf's head, because the next leaf's repeats cover the text from there on.
        """
        is_selected = find(distinct(heads), self._heads) >= 0
        starts = self._positions[is_selected]
        ends = self._words.bounds[self._owners[is_selected] + 1]
        ends[:-1] = np.minimum(ends[:-1], starts[1:] + self._min_words - 1)
        delimited = pc.binary_join_element_wise(self._words.vocabulary, "", " ")
        delimited = delimited.take(self._words.codes)
        offsets = lengths_to_offsets(pc.binary_length(delimited).to_numpy())
        text = delimited.buffers()[2]
        leaves = defaultdict(list)
        for start, byte_start, byte_end in np.stack(
            [starts, offsets[starts], offsets[ends]], 1
        ).tolist():
            leaves[text[byte_start:byte_end].to_pybytes()].append(start)
        return leaves


def find_left_diverse_heads(
    bucket: int, buffers: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's heads that follow multiple distinct words, and their source buffer indices."""
    records = np.frombuffer(b"".join(buffers), np.int64)
    fingerprints = distinct(records) >> 32
    left_diverse = distinct(fingerprints[1:][fingerprints[1:] == fingerprints[:-1]])
    match_indices = np.flatnonzero(find(left_diverse, records >> 32) >= 0)
    buffer_ends = np.cumsum([len(buffer) // records.itemsize for buffer in buffers])
    heads = bucket << 32 | ((records[match_indices] >> 32) & _LOW_HALF)
    return heads, np.searchsorted(buffer_ends, match_indices, "right")


def iter_internal_nodes(leaves: Sequence[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Build the compact trie of distinct leaves from the top down.

    Yields each internal node's depth in words and the leaves that are its direct children.
    """
    stack = [leaves] if len(leaves) > 1 else []
    while stack:
        subtree_leaves = stack.pop()
        prefix = _common_word_prefix(min(subtree_leaves), max(subtree_leaves))
        prefix_len, edges = len(prefix), defaultdict(list)
        for leaf in subtree_leaves:
            edges[leaf[prefix_len : leaf.find(b" ", prefix_len) + 1]].append(leaf)
        stack.extend(child for child in edges.values() if len(child) > 1)
        yield prefix.count(b" "), [
            child[0] for child in edges.values() if len(child) == 1
        ]


def _common_word_prefix(a: bytes, b: bytes) -> bytes:
    min_len = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:min_len]) ^ int.from_bytes(b[:min_len])
    common_len = min_len - (diff_bits.bit_length() + 7) // 8
    return a[: a.rfind(b" ", 0, common_len) + 1]
