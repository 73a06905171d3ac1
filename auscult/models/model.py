"""A named risk model that combines feature preprocessing with a classifier."""

import hashlib
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np

from auscult.models.classifiers import CLASSIFIERS, Classifier
from auscult.models.layout import FeatureLayout


@dataclass(frozen=True)
class Model:
    """All parameters needed to score a record. Model size is independent of training set size."""

    name: str
    layout: FeatureLayout
    classifier: Classifier

    @classmethod
    def from_record(cls, record: Mapping) -> "Model":
        """Deserialize a model from a model store row or a saved model file."""
        layout = FeatureLayout(
            {entry["field"]: entry["width"] for entry in record["code_widths"]},
            {entry["field"]: (entry["lo"], entry["hi"]) for entry in record["ranges"]},
        )
        return cls(
            record["model_name"],
            layout,
            CLASSIFIERS[record["kind"]].from_record(record),
        )

    def to_record(self) -> dict:
        widths = self.layout.widths
        ranges = self.layout.ranges
        return {
            "model_name": self.name,
            "kind": self.classifier.kind,
            "code_widths": [
                {"field": name, "width": width} for name, width in widths.items()
            ],
            "ranges": [
                {"field": name, "lo": lo, "hi": hi} for name, (lo, hi) in ranges.items()
            ],
            **self.classifier.to_record(),
        }

    def fingerprint(self) -> str:
        """Return a short content hash that distinguishes fitted models with the same name."""
        return hashlib.sha256(json.dumps(self.to_record()).encode()).hexdigest()[:16]

    def scorer(self) -> Callable[[Mapping[str, np.ndarray]], np.ndarray]:
        """Return a function that maps a batch of feature columns to probabilities on executors."""
        raw_scorer = self.raw_scorer()
        return lambda columns: raw_scorer(columns)[-1]

    def raw_scorer(
        self,
    ) -> Callable[[Mapping[str, np.ndarray]], tuple[np.ndarray, ...]]:
        """Like ``scorer``, with the raw predictions for labels 0 and 1 before the probability."""
        layout = self.layout
        kernel = self.classifier.kernel()
        to_probability = self.classifier.chance

        def score_batch(columns: Mapping[str, np.ndarray]) -> tuple[np.ndarray, ...]:
            with np.errstate(invalid="ignore", over="ignore"):
                raw_predictions = kernel(layout.encode(columns))
                return *raw_predictions, to_probability(*raw_predictions)

        return score_batch
