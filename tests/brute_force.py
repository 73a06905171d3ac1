"""Naive single-machine reference implementations for verifying the library's results."""

import csv
import json
import re

import numpy as np
import pandas as pd

from auscult.plans.inputs_sql import EXAMS_CTE, USABLE_SCORES_CTE, csv_lines_cte
from auscult.schema import CATEGORY_MAX_CODES, NUMERIC_FIELDS
from tests.comparing import query_duckdb


def trainable_exams(data_dir: str) -> pd.DataFrame:
    return query_duckdb(
        data_dir, f"WITH {EXAMS_CTE} FROM exams WHERE is_valid AND label IN (0, 1)"
    ).df()


def usable_scores(data_dir: str) -> pd.DataFrame:
    return query_duckdb(data_dir, f"WITH {USABLE_SCORES_CTE} FROM usable").df()


def labelled_lines(data_dir: str) -> pd.DataFrame:
    sql = f"WITH {csv_lines_cte('training_lines')} FROM lines WHERE is_data AND label IN (0, 1)"
    return query_duckdb(data_dir, sql).df()


def expected_messages(data_dir: str) -> dict[tuple[int, int], dict[str, str]]:
    rows = query_duckdb(
        data_dir, "SELECT file_id, line_no, line FROM replay_lines"
    ).fetchall()
    headers = {file_id: cells(line) for file_id, line_no, line in rows if line_no == 1}
    return {
        (file_id, line_no): {
            k: v for k, v in zip(headers.get(file_id, []), cells(line)) if k
        }
        for file_id, line_no, line in rows
        if line_no > 1 and line.strip(" ")
    }


def cells(line: str) -> list[str]:
    # Escape carriage returns, which the csv module would treat as line terminators.
    parsed = next(csv.reader([line.replace("\r", "<CR>")]), None) or [""]
    return [cell.replace("<CR>", "\r") for cell in parsed]


def number(field_name: str, text: str | None) -> float | int | None:
    text = (text or "").strip(" ")
    if field_name == "oldpeak":
        float_pattern = (
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity"
        )
        return float(text) if re.fullmatch(float_pattern, text) else None
    if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


def members(payload: bytes | None) -> dict[str, str | None] | None:
    """Return a message's fields as strings, or None if it is not a single UTF-8 JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            (payload or b"").decode(),
            parse_constant=reject_constant,
            parse_float=str,
            parse_int=str,
        )
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return {
        k: v if v is None or isinstance(v, str) else json.dumps(v)
        for k, v in parsed.items()
    }


def slots(df: pd.DataFrame, include_categorical: bool = True) -> np.ndarray:
    one_hot_columns = [
        df[name] == code
        for name, max_code in CATEGORY_MAX_CODES.items()
        for code in range(max_code)
        if include_categorical
    ]
    columns = [*one_hot_columns, *(df[name] for name in NUMERIC_FIELDS)]
    return np.column_stack(
        [column.to_numpy(float, na_value=np.nan) for column in columns]
    )


def auc(label, score) -> float | None:
    label = np.asarray(label)
    score = np.asarray(score)
    score_diffs = score[label == 1][:, None] - score[label == 0]
    return (
        float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))
        if score_diffs.size
        else None
    )


def log_loss(label, probability) -> float | None:
    label = np.asarray(label)
    return (
        float(-np.mean(np.log(np.where(label == 1, probability, 1 - probability))))
        if len(label)
        else None
    )


class ReferenceLogisticRegression:
    """L2-regularized logistic regression fit by bound optimization, which needs no line search."""

    def __init__(self, x: np.ndarray, label, strength: float = 0.01):
        label = np.asarray(label, float)
        self.means = x.mean(axis=0)
        self.spreads = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0, ddof=1), np.inf)
        z = self._standardized(x)
        penalty = np.r_[0, np.full(x.shape[1], strength)]
        inv_hessian_bound = np.linalg.pinv(z.T @ z / len(z) / 4 + np.diag(penalty))
        self.coefficients = np.zeros(z.shape[1])
        for _ in range(200_000):
            step = inv_hessian_bound @ (
                z.T @ (label - self.chances(x)) / len(z) - penalty * self.coefficients
            )
            self.coefficients += step
            if np.abs(step).max() < 1e-12:
                return
        raise AssertionError("no convergence")

    def chances(self, x: np.ndarray) -> np.ndarray:
        return 1 / (
            1 + np.exp(-(self._standardized(x) * self.coefficients).sum(axis=1))
        )

    def odds_ratios(self) -> list[float]:
        return np.exp(self.coefficients[1:]).tolist()

    def _standardized(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), (x - self.means) / self.spreads])


def fit_isotonic(positives, counts) -> list[float]:
    """Return each point's isotonic regression fit, using the pool adjacent violators algorithm."""
    blocks = []
    for total, weight in zip(positives, counts):
        blocks.append((total, weight, 1))
        while (
            len(blocks) > 1
            and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]
        ):
            blocks.append(tuple(a + b for a, b in zip(blocks.pop(), blocks.pop())))
    return [
        total / weight
        for total, weight, num_points in blocks
        for _ in range(num_points)
    ]
