"""Shingling, bottom-k MinHash sketches, and near-duplicate matching within a bounded tile."""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from auscult.llm.arrays import lengths_to_offsets, distinct
from auscult.llm.words import Words, hash_windows

SKETCH_SCHEMA = (
    "fingerprint BINARY, n_shingles BIGINT, least_overlap BIGINT, sketch ARRAY<BIGINT>"
)

_PADDING = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MinHash:
    """Matches shingle sets whose Jaccard similarity is at least ``percent`` / 100.

    A sketch keeps the ``sketch_size`` smallest values of one hash function. Sketches only prune
    candidate pairs, with margins that keep the false-negative probability below ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 96
    miss_chance: float = 1e-9

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = hash_windows(hashes, self.shingle_words)

        def get_shingles(start: int, end: int) -> np.ndarray:
            if end - start >= self.shingle_words:
                return distinct(shingles[start : end - self.shingle_words + 1])
            short_text_shingles = (
                [xxhash.xxh3_64_intdigest(hashes[start:end])] if end > start else []
            )
            return np.array(short_text_shingles, np.uint64).view(np.int64)

        return [
            get_shingles(start, end) for start, end in pairwise(words.bounds.tolist())
        ]

    def packed_sets(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [values.tobytes() for values in self.shingle_sets(texts)], pa.binary()
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text. Equal sets have equal fingerprints."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(values) for values in sets])
        return pa.record_batch(
            {
                "fingerprint": [xxhash.xxh3_128_digest(values) for values in sets],
                "n_shingles": sizes,
                "least_overlap": self.least_overlap(sizes),
                "sketch": [values[: self.sketch_size] for values in sets],
            }
        ).to_struct_array()

    def least_estimate(self, union_sizes: np.ndarray) -> np.ndarray:
        """Return a lower bound on a matching pair's Jaccard estimate, by Serfling's inequality."""
        k = self.sketch_size
        unsampled_fraction = np.where(
            union_sizes > k, 1 - (k - 1) / np.maximum(union_sizes, 1), 0
        )
        margin = np.sqrt(unsampled_fraction * -math.log(self.miss_chance) / (2 * k))
        return self.percent / 100 - margin - 1e-9

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of sketch values each set shares with any matching set."""
        union_sizes = np.stack([sizes, sizes * 100 // self.percent])
        overlaps = np.minimum(union_sizes, self.sketch_size) * self.least_estimate(
            union_sizes
        )
        return np.maximum(np.ceil(overlaps.min(axis=0)), 1).astype(np.int64)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges (``a``, ``b``) that merge the components of a tile's matching documents.

        Candidates come from an inverted index of the ``listed`` values, are filtered by estimated
        Jaccard similarity, and are verified on their full sets. Documents already in the same
        connected component are skipped, and there are fewer edges than documents. Unless the
        tile's ``whole`` flag is set, only documents from different blocks are compared.
        """
        sets = _Sets(tile["shingles"].to_pylist(), self.sketch_size)
        blocks = tile["block"].to_numpy()
        compare_all = tile["whole"][0].as_py()
        initial_components = tile["component"].to_numpy()
        components = initial_components.copy()
        inverted_index = defaultdict(int)
        for doc_idx, values in enumerate(tile["listed"].to_pylist()):
            candidate_mask, doc_bit = 0, 1 << doc_idx
            for value in values:
                candidate_mask |= inverted_index[value]
                inverted_index[value] |= doc_bit
            candidates = _find_set_bits(candidate_mask)
            disconnected = components[candidates] != components[doc_idx]
            candidates = candidates[
                disconnected & (compare_all | (blocks[candidates] != blocks[doc_idx]))
            ]
            for predicate in (self._may_be_linked, self._are_linked):
                candidates = (
                    candidates[predicate(sets, doc_idx, candidates)]
                    if len(candidates)
                    else candidates
                )
            if len(candidates):
                to_merge = components[np.append(candidates, doc_idx)]
                components[np.isin(components, to_merge)] = to_merge.min()
        changed = components != initial_components
        return pa.table({"a": initial_components[changed], "b": components[changed]})

    def _may_be_linked(
        self, sets: "_Sets", doc_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        max_union = (
            (sets.sizes[doc_idx] + sets.sizes[candidates]) * 100 // (100 + self.percent)
        )
        size_compatible = max_union >= np.maximum(
            sets.sizes[doc_idx], sets.sizes[candidates]
        )
        return size_compatible & (
            sets.estimates(doc_idx, candidates) >= self.least_estimate(max_union)
        )

    def _are_linked(
        self, sets: "_Sets", doc_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        overlaps = sets.intersections(doc_idx, candidates)
        return 100 * overlaps >= self.percent * (
            sets.sizes[doc_idx] + sets.sizes[candidates] - overlaps
        )


class _Sets:
    """A tile's non-empty shingle sets, with each hash encoded as its dense rank in the tile."""

    def __init__(self, packed: list[bytes], sketch_size: int):
        values, ranks = np.unique(
            np.frombuffer(b"".join(packed), np.int64), return_inverse=True
        )
        self.sizes = np.array([len(buffer) // values.itemsize for buffer in packed])
        self._members = [
            ranks[start:end] for start, end in pairwise(lengths_to_offsets(self.sizes))
        ]
        self._marks = np.zeros(len(values), bool)
        self._sketches = np.full((len(packed), sketch_size), _PADDING, np.int32)
        for sketch, members in zip(self._sketches, self._members):
            sketch[: len(members)] = members[:sketch_size]

    def estimates(self, doc_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity as the fraction of a union's bottom-k values in both sets."""
        sketches = self._sketches[candidates]
        merged = np.sort(
            np.hstack(
                [sketches, np.broadcast_to(self._sketches[doc_idx], sketches.shape)]
            )
        )
        is_duplicate = np.zeros(merged.shape, bool)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        ranks = np.cumsum(~is_duplicate, axis=1, dtype=np.int32)
        in_union_sketch = (ranks <= sketches.shape[1]) & (merged != _PADDING)
        return (in_union_sketch & is_duplicate).sum(axis=1) / (
            in_union_sketch & ~is_duplicate
        ).sum(axis=1)

    def intersections(self, doc_idx: int, candidates: np.ndarray) -> np.ndarray:
        self._marks[self._members[doc_idx]] = True
        hits = self._marks[
            np.concatenate([self._members[idx] for idx in candidates.tolist()])
        ]
        self._marks[self._members[doc_idx]] = False
        return np.add.reduceat(
            hits, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )


def _find_set_bits(mask: int) -> np.ndarray:
    mask_bytes = np.frombuffer(
        mask.to_bytes(mask.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(mask_bytes, bitorder="little"))
