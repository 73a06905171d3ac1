"""A BM25 inverted index that evaluates batches of threshold queries with block-max WAND."""

from collections.abc import Iterator, Sequence

import numpy as np

from auscult.llm.arrays import expand_ranges, find, find_run_starts, cumsum_by_key

# Standard BM25 parameters: term-frequency saturation and length normalisation.
K1, B = 1.2, 0.75
# Impacts are quantised to integers so that upper bounds and scores compare exactly.
FULL_SCORE = 1 << 20
ENTRIES_PER_BLOCK = 4

_LANES_PER_BATCH = 1 << 15
_NO_PIVOT = np.iinfo(np.int64).max


class BlockMaxIndex:
    """Postings of BM25 impacts, scaled so that each entry scores ``FULL_SCORE`` against itself.

    All posting lists share the same block boundaries, and each block stores its maximum impact.
    ``entries`` are arrays of term hashes, ``terms`` holds their sorted distinct hashes, and
    ``idf`` is aligned with ``terms``.
    """

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        terms: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
    ):
        self._hashes = terms
        self._ranges = -(-len(entries) // ENTRIES_PER_BLOCK)
        self._width = self._ranges * ENTRIES_PER_BLOCK
        lengths = np.array([len(entry) for entry in entries])
        token_entry_ids = np.repeat(np.arange(len(entries)), lengths)
        keys = find(terms, np.concatenate(entries)) * self._width + token_entry_ids
        keys, term_freqs = np.unique(keys, return_counts=True)
        term_idx, entry_ids = np.divmod(keys, self._width)
        length_norm = K1 * (1 - B + B * lengths[entry_ids] / mean_length)
        weights = idf[term_idx] * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        impacts = np.ceil(
            FULL_SCORE * weights / np.bincount(entry_ids, weights)[entry_ids]
        ).astype(int)

        # Assign term IDs by maximum impact, so a sorted query lists its lowest-impact terms first.
        max_impacts = np.maximum.reduceat(impacts, find_run_starts(term_idx))
        self._numbers = np.argsort(np.argsort(max_impacts, kind="stable"))
        self._term_max = np.sort(max_impacts)
        keys = self._numbers[term_idx] * self._width + entry_ids
        order = np.argsort(keys)
        self._postings = keys[order]
        self._impacts = impacts[order]

        starts = find_run_starts(self._postings // ENTRIES_PER_BLOCK)
        self._blocks = self._postings[starts] // ENTRIES_PER_BLOCK
        self._block_range = self._blocks % self._ranges
        self._block_max = np.maximum.reduceat(self._impacts, starts)
        self._block_bounds = np.append(starts, len(keys))
        self._term_bounds = np.searchsorted(
            self._blocks, np.arange(len(terms) + 1) * self._ranges
        )

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each hash, or -1 if the term is not in the index."""
        indices = find(self._hashes, hashes)
        return np.where(indices >= 0, self._numbers[indices], -1)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, min_score_ratio: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, score / ``FULL_SCORE``) for matches reaching ``min_score_ratio``.

        ``queries`` and ``terms`` are parallel arrays of distinct (query ID, term ID) pairs, sorted
        by query and then by term.
        """
        threshold = max(round(min_score_ratio * FULL_SCORE), 1)
        batch_size = max(_LANES_PER_BATCH // self._ranges, 1)
        starts = find_run_starts(queries // batch_size)
        for start, end in zip(starts, [*starts[1:], len(queries)]):
            first_query = queries[start]
            candidates = self._live_blocks(
                queries[start:end] - first_query, terms[start:end], threshold
            )
            for positions, scores in self._wand(*candidates, threshold):
                query_idx, entry_ids = np.divmod(positions, self._width)
                score_ratios = np.minimum(scores / FULL_SCORE, 1)
                yield from zip(
                    (first_query + query_idx).tolist(),
                    entry_ids.tolist(),
                    score_ratios.tolist(),
                )

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lanes whose score upper bound reaches the threshold, paired with their blocks.

        A *lane* is a (query, entry range) pair. Low-impact terms have the longest posting lists,
        so they are looked up only in lanes where they could lift the other terms' upper bound to
        the threshold.
        """
        num_queries = queries[-1] + 1
        max_impacts = self._term_max[terms]
        is_low_impact = cumsum_by_key(queries, max_impacts) < threshold // 3
        essential_terms = terms[~is_low_impact]
        source_idx, blocks = expand_ranges(
            self._term_bounds[essential_terms], self._term_bounds[essential_terms + 1]
        )
        lanes = (queries[~is_low_impact] * self._ranges)[
            source_idx
        ] + self._block_range[blocks]
        essential_bounds = np.bincount(
            lanes, self._block_max[blocks], num_queries * self._ranges
        )
        low_impact_bounds = np.bincount(
            queries[is_low_impact], max_impacts[is_low_impact], num_queries
        )
        candidate_lanes = np.flatnonzero(
            essential_bounds + np.repeat(low_impact_bounds, self._ranges) >= threshold
        )

        query_idx, range_idx = np.divmod(candidate_lanes, self._ranges)
        low_impact_offsets = np.searchsorted(
            queries[is_low_impact], np.arange(num_queries + 1)
        )
        source_idx, term_idx = expand_ranges(
            low_impact_offsets[query_idx], low_impact_offsets[query_idx + 1]
        )
        block_idx = find(
            self._blocks,
            terms[is_low_impact][term_idx] * self._ranges + range_idx[source_idx],
        )
        lanes = np.concatenate([lanes, candidate_lanes[source_idx[block_idx >= 0]]])
        blocks = np.concatenate([blocks, block_idx[block_idx >= 0]])
        meets_threshold = (np.bincount(lanes, self._block_max[blocks]) >= threshold)[
            lanes
        ]
        return lanes[meets_threshold], blocks[meets_threshold]

    def _wand(
        self, lanes: np.ndarray, blocks: np.ndarray, threshold: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run WAND with one cursor per block, vectorised across lanes.

        A lane's pivot is the first entry at which the cursors' cumulative block maxima reach the
        threshold. It is scored if no cursor precedes it; otherwise those cursors skip to it.
        """
        cursors = self._block_bounds[blocks]
        while len(lanes):
            positions = (
                lanes * ENTRIES_PER_BLOCK + self._postings[cursors] % ENTRIES_PER_BLOCK
            )
            order = np.argsort(positions)
            lanes, blocks, cursors, positions = (
                x[order] for x in (lanes, blocks, cursors, positions)
            )
            starts = find_run_starts(lanes)
            sizes = np.diff(starts, append=len(lanes))
            meets_threshold = cumsum_by_key(lanes, self._block_max[blocks]) >= threshold
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, positions, _NO_PIVOT), starts
            )
            aligned = positions[starts] == pivots

            on_pivot = positions == np.repeat(pivots, sizes)
            scores = np.add.reduceat(self._impacts[cursors] * on_pivot, starts)
            hits = aligned & (scores >= threshold)
            yield pivots[hits], scores[hits]

            active = np.repeat(pivots != _NO_PIVOT, sizes)
            gaps = np.maximum(np.repeat(pivots + aligned, sizes) - positions, 0)[active]
            cursors = np.searchsorted(
                self._postings, self._postings[cursors[active]] + gaps
            )
            in_block = cursors < self._block_bounds[blocks[active] + 1]
            lanes, blocks, cursors = (
                lanes[active][in_block],
                blocks[active][in_block],
                cursors[in_block],
            )
