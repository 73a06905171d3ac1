"""A small neural network that predicts a masked token from its context window.

The context embeddings are concatenated and passed through one tanh layer. The output is a two-level
hierarchical softmax (a branch, then a token within it), so each token needs 2 * ``branches`` logits
rather than ``branches`` ** 2. All weights are stored in one flat vector, which makes replicas easy
to average.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

# Standard Adam decay rates for the first and second moments.
_BETA1, _BETA2 = 0.9, 0.999


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture: ``reach`` context tokens per side and ``branches`` ** 2 token IDs."""

    reach: int = 2
    embedding: int = 8
    hidden: int = 16
    branches: int = 32

    @property
    def units(self) -> int:
        return self.branches**2

    def windows(self, token_ids: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Return each token's context window, padded with ID ``self.units`` at text boundaries."""
        positions = np.arange(len(token_ids)) + self.reach * (owners + 1)
        padded = np.full(
            positions.max(initial=0) + self.reach + 1, self.units, np.int32
        )
        padded[positions] = token_ids
        offsets = [offset for offset in range(-self.reach, self.reach + 1) if offset]
        return np.stack([padded[positions + offset] for offset in offsets], axis=1)

    def initial_weights(self, token_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return small random weights, with output biases matching the unigram distribution."""
        size = sum(map(math.prod, self._shapes()))
        weights = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        *_, b_branch, _, b_token = self._layers(weights)
        counts = (token_counts + 0.01).reshape(self.branches, self.branches)
        b_branch[:] = np.log(counts.sum(axis=1) / counts.sum())
        b_token[:] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return weights

    def log_chances(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target given its context window."""
        order = np.argsort(targets)
        _, _, probs, target_idx = self._forward(weights, windows[order], targets[order])
        log_probs = np.empty(len(targets))
        log_probs[order] = np.log(np.maximum(probs[target_idx], 1e-30)).sum(axis=0)
        return log_probs

    def gradient(
        self,
        weights: np.ndarray,
        windows: np.ndarray,
        targets: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, weighted by ``counts``."""
        order = np.argsort(targets)
        windows, targets = windows[order], targets[order]
        inputs, hidden, d_logits, target_idx = self._forward(weights, windows, targets)
        d_logits[target_idx] -= 1
        d_logits *= (counts[order] / counts.sum()).astype(d_logits.dtype)
        _, w_hidden, _, w_branch, _, w_token, _ = self._layers(weights)
        gradient = np.zeros_like(weights)
        d_embeddings, dw_hidden, db_hidden, dw_branch, db_branch, dw_token, db_token = (
            self._layers(gradient)
        )

        dw_branch[:], db_branch[:] = d_logits[0] @ hidden, d_logits[0].sum(axis=1)
        d_hidden = d_logits[0].T @ w_branch
        for branch, rows in self._by_branch(targets):
            d_token_logits = d_logits[1, :, rows]
            dw_token[branch], db_token[branch] = d_token_logits @ hidden[
                rows
            ], d_token_logits.sum(axis=1)
            d_hidden[rows] += d_token_logits.T @ w_token[branch]
        d_hidden *= 1 - hidden * hidden
        dw_hidden[:], db_hidden[:] = inputs.T @ d_hidden, d_hidden.sum(axis=0)
        flat_idx = (
            np.arange(d_embeddings.size)
            .reshape(d_embeddings.shape)
            .take(windows, axis=0)
            .ravel()
        )
        np.add.at(d_embeddings.ravel(), flat_idx, (d_hidden @ w_hidden.T).ravel())
        return gradient

    def train(
        self,
        weights: np.ndarray,
        minibatches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        learning_rate: float,
    ) -> np.ndarray:
        """Run one Adam step per (windows, targets, counts) minibatch and return the new weights."""
        weights, moment1, moment2 = (
            weights.copy(),
            np.zeros_like(weights),
            np.zeros_like(weights),
        )
        for step, minibatch in enumerate(minibatches, 1):
            # The epsilon keeps the moments of unused weights from decaying into slow subnormals.
            gradient = self.gradient(weights, *minibatch) + 1e-15
            moment1 += (1 - _BETA1) * (gradient - moment1)
            moment2 += (1 - _BETA2) * (gradient * gradient - moment2)
            step_size = learning_rate * math.sqrt(1 - _BETA2**step) / (1 - _BETA1**step)
            weights -= step_size * moment1 / (np.sqrt(moment2) + 1e-5)
        return weights

    def _forward(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> tuple:
        """Run the forward pass. ``targets`` must be sorted.

        Return the input embeddings, the hidden activations, the probabilities at both softmax
        levels, and the targets' indices into those probabilities.
        """
        embeddings, w_hidden, b_hidden, w_branch, b_branch, w_token, b_token = (
            self._layers(weights)
        )
        inputs = embeddings.take(windows, axis=0).reshape(len(targets), -1)
        hidden = np.tanh(inputs @ w_hidden + b_hidden)
        probs = np.empty((2, self.branches, len(targets)), weights.dtype)
        probs[0] = w_branch @ hidden.T + b_branch[:, None]
        for branch, rows in self._by_branch(targets):
            probs[1, :, rows] = (
                w_token[branch] @ hidden[rows].T + b_token[branch, :, None]
            )
        probs -= probs.max(axis=1, keepdims=True)
        np.exp(probs, out=probs)
        probs /= probs.sum(axis=1, keepdims=True)
        target_idx = (
            [[0], [1]],
            np.stack(np.divmod(targets, self.branches)),
            np.arange(len(targets)),
        )
        return inputs, hidden, probs, target_idx

    def _by_branch(self, targets: np.ndarray) -> list[tuple[int, slice]]:
        bounds = np.searchsorted(
            targets, np.arange(self.branches + 1) * self.branches
        ).tolist()
        return [
            (branch, slice(a, b))
            for branch, (a, b) in enumerate(pairwise(bounds))
            if a < b
        ]

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.units + 1, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (self.hidden,),
            (self.branches, self.hidden),
            (self.branches,),
            (self.branches, self.branches, self.hidden),
            (self.branches, self.branches),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes()
        bounds = pairwise(accumulate(map(math.prod, shapes), initial=0))
        return [
            weights[start:end].reshape(shape)
            for (start, end), shape in zip(bounds, shapes)
        ]
