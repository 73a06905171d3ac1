"""Parameters and batch inference for logistic, forest and multilayer perceptron classifiers.

A *kernel* maps a feature matrix of shape (num_features, num_records) to the *raw predictions* for
labels 0 and 1. ``chance`` converts these to the probability of label 1.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np

Kernel = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-log_odds))


def _affine(weights: np.ndarray, biases: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Compute ``weights @ inputs + biases`` with a deterministic summation order.

    BLAS summation order depends on a record's position in the batch. Identical records would then
    differ in the last bit and no longer tie in rankings.
    """
    outputs = np.zeros((len(biases), inputs.shape[1]))
    for output, unit_weights, bias in zip(outputs, weights, biases):
        for weight, values in zip(unit_weights, inputs, strict=True):
            output += weight * values
        output += bias
    return outputs


@dataclass(frozen=True)
class Logistic:
    """Binary logistic regression: the log-odds are linear in the features."""

    kind: ClassVar[str] = "logistic"
    weights: list[float]
    intercept: float

    @classmethod
    def from_record(cls, record: Mapping) -> "Logistic":
        return cls(record["weights"], record["intercept"])

    def to_record(self) -> dict:
        return {"weights": self.weights, "intercept": self.intercept}

    def kernel(self) -> Kernel:
        weights = np.array([self.weights])
        biases = np.array([self.intercept])

        def predict_raw(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            [log_odds] = _affine(weights, biases, features)
            return -log_odds, log_odds

        return predict_raw

    @staticmethod
    def chance(raw_negative: np.ndarray, raw_positive: np.ndarray) -> np.ndarray:
        return sigmoid(raw_positive)


class Node(NamedTuple):
    """A split that sends ``features[slot] <= threshold`` left, or a leaf if ``slot`` is None."""

    tree: int
    node: int
    slot: int | None
    threshold: float | None
    left_node: int | None
    right_node: int | None
    share: float | None


@dataclass(frozen=True)
class Forest:
    """A decision tree ensemble that averages leaf probabilities. Each tree is rooted at node 0."""

    kind: ClassVar[str] = "forest"
    nodes: list[Node]

    @classmethod
    def from_record(cls, record: Mapping) -> "Forest":
        return cls([Node(**node) for node in record["nodes"]])

    def to_record(self) -> dict:
        return {"nodes": [node._asdict() for node in self.nodes]}

    def levels(self) -> list[list[Node]]:
        """Return the nodes of all trees grouped by depth, roots first."""
        by_id = {(node.tree, node.node): node for node in self.nodes}
        levels, level = [], sorted(node for node in self.nodes if node.node == 0)
        while level:
            if len(levels) > len(by_id):
                raise ValueError("the forest's nodes form a cycle")
            levels.append(level)
            splits = [node for node in level if node.slot is not None]
            level = [
                by_id[n.tree, child]
                for n in splits
                for child in (n.left_node, n.right_node)
            ]
        return levels

    def kernel(self) -> Kernel:
        levels = self.levels()
        num_trees = len(levels[0])
        max_depth = len(levels) - 1
        nodes = [node for level in levels for node in level]
        index_by_id = {
            (node.tree, node.node): index for index, node in enumerate(nodes)
        }
        # Leaves point to themselves, so all records can take the same number of steps.
        child_ids = [
            (n.node,) * 2 if n.slot is None else (n.left_node, n.right_node)
            for n in nodes
        ]
        children = np.array(
            [
                index_by_id[n.tree, child]
                for n, pair in zip(nodes, child_ids)
                for child in pair
            ]
        )
        feature_idx = np.array([node.slot or 0 for node in nodes])
        thresholds = np.array([node.threshold or 0.0 for node in nodes])
        leaf_probs = np.array([node.share or 0.0 for node in nodes])

        def predict_raw(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            batch_size = features.shape[1]
            values = features.ravel()
            offsets = feature_idx * batch_size
            record_idx = np.arange(batch_size)
            prob_sum = np.zeros(batch_size)
            for root in range(num_trees):
                node_idx = np.full(batch_size, root)
                for _ in range(max_depth):
                    goes_right = values.take(
                        offsets.take(node_idx) + record_idx
                    ) > thresholds.take(node_idx)
                    node_idx = children.take(2 * node_idx + goes_right)
                prob_sum += leaf_probs.take(node_idx)
            return num_trees - prob_sum, prob_sum

        return predict_raw

    @staticmethod
    def chance(raw_negative: np.ndarray, raw_positive: np.ndarray) -> np.ndarray:
        return raw_positive / np.rint(raw_negative + raw_positive)


class Layer(NamedTuple):
    """A dense layer, with one weight vector and one bias per unit."""

    weights: list[list[float]]
    biases: list[float]


@dataclass(frozen=True)
class Perceptron:
    """A multilayer perceptron with sigmoid hidden layers and a two-unit softmax output."""

    kind: ClassVar[str] = "perceptron"
    layers: list[Layer]

    @classmethod
    def from_record(cls, record: Mapping) -> "Perceptron":
        return cls([Layer(**layer) for layer in record["layers"]])

    def to_record(self) -> dict:
        return {"layers": [layer._asdict() for layer in self.layers]}

    def kernel(self) -> Kernel:
        *hidden, output = [
            (np.array(weights), np.array(biases)) for weights, biases in self.layers
        ]

        def predict_raw(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            for layer in hidden:
                activations = sigmoid(_affine(*layer, activations))
            return tuple(_affine(*output, activations))

        return predict_raw

    @staticmethod
    def chance(raw_negative: np.ndarray, raw_positive: np.ndarray) -> np.ndarray:
        return sigmoid(raw_positive - raw_negative)


Classifier = Logistic | Forest | Perceptron
CLASSIFIERS = {
    classifier.kind: classifier for classifier in (Logistic, Forest, Perceptron)
}
