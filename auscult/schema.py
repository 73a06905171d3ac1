"""Exam record schema: field types, feature sets and the target column."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Exam fields and their Spark types, in the order they appear in files and messages.
FIELD_TYPES = {
    "age": "BIGINT",
    "sex": "BIGINT",
    "cp": "BIGINT",
    "trtbps": "BIGINT",
    "chol": "BIGINT",
    "fbs": "BIGINT",
    "restecg": "BIGINT",
    "thalachh": "BIGINT",
    "exng": "BIGINT",
    "oldpeak": "DOUBLE",
    "slp": "BIGINT",
    "caa": "BIGINT",
    "thall": "BIGINT",
    "output": "BIGINT",
}
FIELDS = tuple(FIELD_TYPES)
TARGET = "output"
FEATURES = tuple(name for name in FIELDS if name != TARGET)

# Numeric features, and categorical features with their maximum codes, in feature vector order.
NUMERIC_FIELDS = ("age", "trtbps", "chol", "thalachh", "oldpeak")
CATEGORY_MAX_CODES = {
    "sex": 1,
    "cp": 3,
    "fbs": 1,
    "restecg": 2,
    "slp": 2,
    "exng": 1,
    "caa": 4,
    "thall": 3,
}

# Sentinel ids that clinics assign to unidentified patients.
UNIDENTIFIED_PATIENT_IDS = (9_999_999_999,)


@dataclass(frozen=True)
class FeatureSet:
    """Model input columns: numeric features, and categorical features coded from 0 to a maximum."""

    numerics: tuple[str, ...] = ()
    codes: Mapping[str, int] = field(default_factory=dict)

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.numerics, *self.codes)


ALL_FEATURES = FeatureSet(NUMERIC_FIELDS, CATEGORY_MAX_CODES)
NUMERIC_FEATURES = FeatureSet(NUMERIC_FIELDS)
