"""DuckDB reference SQL for the profiling and monitoring queries."""

from itertools import combinations

from auscult.plans.inputs_sql import (
    EXAMS_CTE,
    MESSAGES_CTE,
    LATEST_REPORTS_CTE,
    LATEST_MESSAGE_PREDICATE,
    render_per_field,
    scored,
)
from auscult.schema import CATEGORY_MAX_CODES, FEATURES, FIELDS, NUMERIC_FIELDS, TARGET


def _unpivot(table: str, fields) -> str:
    """Build a subquery that unpivots ``fields`` into ``field`` and ``amount`` columns."""
    return f"""(SELECT *, unnest({list(fields)}) AS field,
        unnest([{render_per_field("{f}::DOUBLE", fields)}]) AS amount FROM {table})"""


_TRAINABLE_CTE = "trainable AS (SELECT * FROM exams WHERE is_valid AND label IN (0, 1))"
_MONTH_EXPR = "date_trunc('month', received_at)::DATE"

CLASS_BALANCE = """
SELECT output AS label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM exam_records GROUP BY output"""

FIELD_PROFILE = f"""
WITH cells AS (
    SELECT *, if(isfinite(amount), amount, NULL) AS x FROM {_unpivot("exam_records", FIELDS)})
SELECT field, count(record_id) - count(amount) AS n_null, count(amount) - count(x) AS n_nonfinite,
    count(x) AS n_finite, count(DISTINCT x) AS n_distinct, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean, stddev_samp(x) AS std_dev, median(x) AS median
FROM (SELECT unnest({list(FIELDS)}) AS field) LEFT JOIN cells USING (field) GROUP BY field"""

_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS field_a, '{b}' AS field_b, count(*) AS n,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM trainable""" for a, b in combinations(sorted([*NUMERIC_FIELDS, TARGET]), 2)
)

FEATURE_CORRELATIONS = f"WITH {EXAMS_CTE}, {_TRAINABLE_CTE} {_CORRELATIONS}"

CODE_LABEL_ASSOCIATION = f"""
WITH {EXAMS_CTE}, {_TRAINABLE_CTE}, cells AS {_unpivot("trainable", CATEGORY_MAX_CODES)},
by_code AS (SELECT field, amount, count(*) AS code_total FROM cells GROUP BY ALL),
by_label AS (SELECT field, label, count(*) AS label_total FROM cells GROUP BY ALL),
by_both AS (SELECT field, amount, label, count(*) AS observed FROM cells GROUP BY ALL),
grid AS (
    SELECT *, code_total * label_total / (SELECT count(*) FROM trainable) AS expected
    FROM by_code JOIN by_label USING (field) LEFT JOIN by_both USING (field, amount, label))
SELECT field, sum(observed)::BIGINT AS n,
    sum((coalesce(observed, 0) - expected) ** 2 / expected) AS chi_square,
    ((count(DISTINCT amount) - 1) * (count(DISTINCT label) - 1))::INT AS dof,
    if(dof > 0, sqrt(chi_square / n), NULL) AS cramers_v
FROM grid GROUP BY field"""

FEATURE_DRIFT = f"""
WITH {EXAMS_CTE}, {MESSAGES_CTE},
baseline AS (SELECT field, amount FROM {_unpivot("exams", FEATURES)} WHERE is_valid),
live AS (SELECT field, amount, {_MONTH_EXPR} AS month FROM {_unpivot("messages", FEATURES)} WHERE is_valid),
edges AS (
    SELECT field, [sorted[ceil(k * len(sorted) / 10)::INT] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT field, list(amount ORDER BY amount) AS sorted FROM baseline GROUP BY field)
), binned AS (
    SELECT field, month, list(if(
        list_contains({list(CATEGORY_MAX_CODES)}, field), amount, len([c FOR c IN cuts IF c < amount]))) AS bins
    FROM (FROM baseline UNION ALL BY NAME FROM live) JOIN edges USING (field) GROUP BY ALL
), shares AS (
    SELECT field, month, len(bins) AS n, bin,
        greatest(len([b FOR b IN bins IF b = bin]) / len(bins), 0.0001) AS share
    FROM binned, range(10) AS numbers(bin))
SELECT field AS feature, a.month, a.n, sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM shares a JOIN shares b USING (field, bin) WHERE a.month IS NOT NULL AND b.month IS NULL
GROUP BY ALL"""

SCORE_DRIFT = f"""
WITH RECURSIVE {EXAMS_CTE}, {MESSAGES_CTE}, dated AS (
    SELECT NULL::DATE AS month, is_valid, {render_per_field("{f}", FEATURES)} FROM exams
    UNION ALL SELECT {_MONTH_EXPR}, is_valid, {render_per_field("{f}", FEATURES)} FROM messages
), {scored("dated", "logistic_full")}, edges AS MATERIALIZED (
    SELECT [sorted[ceil(k * len(sorted) / 10)::INT] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT list(probability ORDER BY probability) AS sorted FROM scored WHERE month IS NULL)
), binned AS (
    SELECT month, list(len([c FOR c IN cuts IF c < probability])) AS bins
    FROM scored, edges GROUP BY month
), shares AS (
    SELECT month, len(bins) AS n, bin,
        greatest(len([b FOR b IN bins IF b = bin]) / len(bins), 0.0001) AS share
    FROM binned, range(10) AS numbers(bin))
SELECT a.month, a.n, sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM shares a JOIN shares b USING (bin) WHERE a.month IS NOT NULL AND b.month IS NULL
GROUP BY ALL"""

DIAGNOSIS_FOLLOW_UP = f"""
WITH RECURSIVE {MESSAGES_CTE}, {LATEST_REPORTS_CTE}, {scored("messages", "logistic_full")}, latest AS (
    SELECT exam_id, clinic_id, prediction FROM scored m WHERE exam_id IS NOT NULL
    QUALIFY {LATEST_MESSAGE_PREDICATE})
SELECT clinic_id, prediction, count(*) AS exams, count(label) AS diagnosed,
    count(label) / count(*) AS follow_up_rate, avg(label) AS disease_rate
FROM latest LEFT JOIN reported USING (exam_id) GROUP BY clinic_id, prediction"""

INPUTS_OUTSIDE_FITTED_RANGE = f"""
WITH {MESSAGES_CTE}, fitted AS (
    SELECT unnest(ranges, recursive := true) FROM saved_models WHERE model_name = 'logistic_full')
SELECT field, clinic_id, count(*) AS n,
    count(*) FILTER (amount < lo) AS n_below, count(*) FILTER (amount > hi) AS n_above,
    min((amount - lo) / (hi - lo)) AS min_scaled, max((amount - lo) / (hi - lo)) AS max_scaled
FROM {_unpivot("messages", NUMERIC_FIELDS)} JOIN fitted USING (field) WHERE is_valid GROUP BY ALL"""

# Exact counterpart of ``flagged_patients_approx``.
FLAGGED_PATIENTS = f"""
WITH RECURSIVE {MESSAGES_CTE}, {scored("messages", "logistic_full")}, flagged AS (
    SELECT coalesce(region_name, 'unknown') AS region_name, {_MONTH_EXPR} AS month, patient_id
    FROM scored LEFT JOIN clinics USING (clinic_id) WHERE prediction = 1 AND patient_id IS NOT NULL)
SELECT region_name, month, count(*) AS n_messages, count(DISTINCT patient_id) AS patients
FROM flagged GROUP BY GROUPING SETS ((region_name, month), (region_name))"""
