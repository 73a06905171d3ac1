"""Fitted feature preprocessing that maps a record to a classifier's feature vector."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from auscult.functions.sql import double, quote
from auscult.schema import FeatureSet

# Scaled value of a numeric feature that was constant in the training data.
CONSTANT_FEATURE_SCALED_VALUE = 0.5


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: one-hot categorical features, then min-max scaled numeric features.

    A category code equal to its block's width encodes as all zeros. Numeric values outside the
    fitted range are not clipped.
    """

    widths: Mapping[str, int]
    ranges: Mapping[str, tuple[float, float]]

    @classmethod
    def unscaled(cls, features: FeatureSet) -> "FeatureLayout":
        """Create a layout that leaves numeric features unscaled."""
        return cls(dict(features.codes), dict.fromkeys(features.numerics, (0.0, 1.0)))

    @property
    def features(self) -> FeatureSet:
        """The input features that this layout encodes."""
        return FeatureSet(tuple(self.ranges), self.widths)

    @property
    def slot_names(self) -> list[str]:
        one_hot = [
            f"{name}={code}"
            for name, width in self.widths.items()
            for code in range(width)
        ]
        return [*one_hot, *self.ranges]

    @property
    def slot_fields(self) -> list[str]:
        """The source field of each vector slot."""
        one_hot = [name for name, width in self.widths.items() for _ in range(width)]
        return [*one_hot, *self.ranges]

    def only(self, name: str) -> "FeatureLayout":
        """Return the layout restricted to a single field."""
        if name in self.widths:
            return FeatureLayout({name: self.widths[name]}, {})
        return FeatureLayout({}, {name: self.ranges[name]})

    def scaled(self, name: str) -> Column:
        """Min-max scale a numeric feature so that its fitted range maps to [0, 1]."""
        return F.expr(self._scaled_sql(name))

    def slots(self) -> list[Column]:
        return [F.expr(slot) for slot in self._slots_sql()]

    def vector(self) -> Column:
        """Return all slots as a single array column."""
        return F.expr(f"CAST(array({', '.join(self._slots_sql())}) AS ARRAY<DOUBLE>)")

    def weighted_sum(self, weights: Sequence[float] | str) -> Column:
        """Return the dot product with ``weights``, given as constants or an array column name."""
        slots = self._slots_sql()
        if isinstance(weights, str):
            factors = [f"{quote(weights)}[{index}]" for index in range(len(slots))]
        else:
            factors = map(double, weights)
        terms = (
            f"{factor} * {slot}" for factor, slot in zip(factors, slots, strict=True)
        )
        return F.expr(" + ".join(terms))

    def encode(self, columns: Mapping[str, np.ndarray]) -> np.ndarray:
        """Encode a batch of records as a feature matrix with one row per slot."""
        slots = [
            columns[name] == code
            for name, width in self.widths.items()
            for code in range(width)
        ]
        for name, (lo, hi) in self.ranges.items():
            if lo == hi:
                slots.append(np.full(len(columns[name]), CONSTANT_FEATURE_SCALED_VALUE))
            else:
                slots.append((columns[name] - lo) / (hi - lo))
        return np.array(slots, dtype=np.float64)

    def _slots_sql(self) -> list[str]:
        indicators = [
            f"IF({quote(name)} = {code}, 1D, 0D)"
            for name, width in self.widths.items()
            for code in range(width)
        ]
        return [*indicators, *map(self._scaled_sql, self.ranges)]

    def _scaled_sql(self, name: str) -> str:
        lo, hi = self.ranges[name]
        if lo == hi:
            return double(CONSTANT_FEATURE_SCALED_VALUE)
        return f"(({quote(name)} - {double(lo)}) / {double(hi - lo)})"
