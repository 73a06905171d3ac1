"""DuckDB reference SQL for the evaluation queries."""

from auscult.plans.inputs_sql import (
    CONFUSION_COUNT_EXPRS,
    METRIC_EXPRS,
    USABLE_SCORES_CTE,
    areas,
)

_RATIO_METRICS = """count(*) AS n, avg((prediction = label)::INT) AS accuracy,
    avg(prediction) FILTER (label = 1) AS sensitivity,
    avg(1 - prediction) FILTER (label = 0) AS specificity"""

_RANKED_CTE = """ranked AS (
    SELECT *, sum(label) OVER downward::BIGINT AS tp, sum(1 - label) OVER downward::BIGINT AS fp,
        sum(label) OVER tied AS tied_positives, sum(1 - label) OVER tied AS tied_negatives,
        sum(label) OVER whole AS positives, sum(1 - label) OVER whole AS negatives
    FROM usable
    WINDOW whole AS (PARTITION BY model_name), tied AS (PARTITION BY model_name, score),
        downward AS (PARTITION BY model_name ORDER BY score DESC))"""

LABEL_PREDICTION_CROSSTAB = f"""
WITH {USABLE_SCORES_CTE}
SELECT model_name, label,
    count(*) FILTER (prediction = 0) AS predicted_0, count(*) FILTER (prediction = 1) AS predicted_1
FROM usable GROUP BY model_name, label"""

CONFUSION_MATRIX = f"""
WITH {USABLE_SCORES_CTE}
SELECT model_name, label, prediction::DOUBLE AS prediction, count(*) AS n
FROM usable GROUP BY ALL"""

CONFUSION_METRICS = f"""
WITH {USABLE_SCORES_CTE}, counts AS (
    SELECT model_name, count(label) AS n, {CONFUSION_COUNT_EXPRS}
    FROM (SELECT DISTINCT model_name FROM score_log) LEFT JOIN usable USING (model_name)
    GROUP BY model_name)
SELECT *, {METRIC_EXPRS} FROM counts"""

ACCURACY_BY_REGION = f"""
WITH {USABLE_SCORES_CTE}, placed AS (
    SELECT model_name, coalesce(region_name, 'unknown') AS region_name, clinic_id,
        prediction = label AS hit
    FROM usable LEFT JOIN clinics USING (clinic_id)
), levels AS (
    SELECT model_name, 'clinic' AS level, region_name, clinic_id, hit FROM placed
    UNION ALL SELECT model_name, 'region', region_name, NULL, hit FROM placed
    UNION ALL SELECT model_name, 'model', NULL, NULL, hit FROM placed)
SELECT model_name, level, region_name, clinic_id,
    count(*) AS n, count(*) FILTER (hit) AS correct, avg(hit::INT) AS accuracy
FROM levels GROUP BY ALL"""

SUBGROUP_METRICS = f"""
WITH {USABLE_SCORES_CTE}, people AS (
    SELECT model_name, label, prediction,
        unnest([if(sex IN (0, 1), sex::TEXT, 'unknown'), 'all']) AS sex_group,
        [if(age >= 0, (age // 10 * 10)::TEXT, 'unknown'), 'all'] AS age_groups
    FROM usable LEFT JOIN exam_records USING (record_id))
SELECT model_name, sex_group, age_group, {_RATIO_METRICS},
    avg(label) FILTER (prediction = 1) AS "precision"
FROM (SELECT *, unnest(age_groups) AS age_group FROM people) GROUP BY ALL"""

THRESHOLD_SWEEP = f"""
WITH {USABLE_SCORES_CTE}, decisions AS (
    SELECT model_name, label, pct::INT AS threshold_pct,
        (score > pct::DOUBLE / 100)::INT AS prediction
    FROM usable, range(101) AS thresholds(pct))
SELECT *, {METRIC_EXPRS} FROM (SELECT model_name, threshold_pct, {CONFUSION_COUNT_EXPRS} FROM decisions GROUP BY ALL)"""

DECISION_CURVE = f"""
WITH {USABLE_SCORES_CTE}, gains AS (
    SELECT *, if(label = 1, 1, -pct / (100 - pct)) AS gain
    FROM usable, range(1, 100) AS thresholds(pct))
SELECT model_name, pct::INT AS threshold_pct,
    avg(if(score > pct::DOUBLE / 100, gain, 0)) AS net_benefit, avg(gain) AS treat_all
FROM gains GROUP BY ALL"""

ROLLING_MODEL_QUALITY = f"""
WITH {USABLE_SCORES_CTE}, days AS (SELECT DISTINCT model_name, scored_at::DATE AS day FROM usable)
SELECT model_name, day, {_RATIO_METRICS}
FROM days JOIN usable USING (model_name) WHERE scored_at::DATE BETWEEN day - 27 AND day
GROUP BY model_name, day"""

PAIRED_MODEL_COMPARISON = f"""
WITH {USABLE_SCORES_CTE},
verdicts AS (SELECT DISTINCT record_id, model_name, prediction = label AS hit FROM usable)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n,
    count(*) FILTER (a.hit AND b.hit) AS both_right,
    count(*) FILTER (a.hit AND NOT b.hit) AS only_a,
    count(*) FILTER (b.hit AND NOT a.hit) AS only_b,
    count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
    (only_a - only_b) ** 2 / nullif(only_a + only_b, 0) AS statistic
FROM verdicts a JOIN verdicts b ON a.record_id = b.record_id AND a.model_name < b.model_name
GROUP BY model_a, model_b"""

ROC_AUC = (
    f"WITH {USABLE_SCORES_CTE}, {areas('usable', 'model_name', 'score')} FROM areas"
)

CLINIC_AUC = f"WITH {USABLE_SCORES_CTE}, {areas('usable', 'model_name, clinic_id', 'score')} FROM areas"

# Exact counterpart of ``roc_auc_approx``.
MONTHLY_ROC_AUC = f"""
WITH {USABLE_SCORES_CTE},
monthly AS (SELECT *, date_trunc('month', scored_at)::DATE AS month FROM usable),
{areas("monthly", "model_name, month", "score")} FROM areas"""

AUC_CONFIDENCE_INTERVAL = f"""
WITH {USABLE_SCORES_CTE}, {_RANKED_CTE}, placed AS (
    SELECT *, if(label = 1, (negatives - fp + tied_negatives / 2) / negatives,
        (tp - tied_positives / 2) / positives) AS placement
    FROM ranked WHERE positives > 1 AND negatives > 1)
SELECT model_name, avg(placement) FILTER (label = 1) AS auc,
    sqrt(var_samp(placement) FILTER (label = 1) / max(positives)
        + var_samp(placement) FILTER (label = 0) / max(negatives)) AS std_error,
    greatest(auc - 1.96 * std_error, 0) AS ci_low, least(auc + 1.96 * std_error, 1) AS ci_high
FROM placed GROUP BY model_name"""

ROC_CURVE = f"""
WITH {USABLE_SCORES_CTE}, {_RANKED_CTE}
SELECT DISTINCT model_name, score AS threshold, tp, fp,
    tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM ranked"""

AVERAGE_PRECISION = f"""
WITH {USABLE_SCORES_CTE}, {_RANKED_CTE}
SELECT model_name, count(*) AS n, avg(label) AS prevalence,
    avg(tp / (tp + fp)) FILTER (label = 1) AS average_precision
FROM ranked GROUP BY model_name"""

THRESHOLD_FOR_SENSITIVITY = f"""
WITH {USABLE_SCORES_CTE}, {_RANKED_CTE}
SELECT model_name, target_pct, score AS threshold, tp, fp, tp / positives AS sensitivity,
    1 - fp / nullif(negatives, 0) AS specificity, tp / (tp + fp) AS "precision"
FROM ranked, (VALUES (90), (95), (99)) AS targets(target_pct)
WHERE positives > 0 AND 100 * tp >= target_pct * positives
QUALIFY row_number() OVER (PARTITION BY model_name, target_pct ORDER BY score DESC) = 1"""

RISK_DECILE_LIFT = f"""
WITH {USABLE_SCORES_CTE}, placed AS (
    SELECT *, sum(label) OVER whole AS all_positives, avg(label) OVER whole AS rate,
        10 * (row_number() OVER (whole ORDER BY score DESC, record_id) - 1)
            // count(*) OVER whole + 1 AS decile
    FROM usable WINDOW whole AS (PARTITION BY model_name))
SELECT model_name, decile::INT AS decile, count(*) AS n, sum(label)::BIGINT AS positives,
    min(score) AS min_score, avg(label) / nullif(max(rate), 0) AS lift,
    sum(sum(label)) OVER (PARTITION BY model_name ORDER BY decile)
        / nullif(max(all_positives), 0) AS captured
FROM placed GROUP BY model_name, decile"""

CALIBRATION_BINS = f"""
WITH {USABLE_SCORES_CTE}
SELECT model_name, least(floor(10 * score), 9)::INT AS bin, count(*) AS n,
    avg(score) AS mean_score, avg(label) AS positive_rate, avg((score - label) ** 2) AS brier,
    avg(-ln(greatest(if(label = 1, score, 1 - score), 1e-15))) AS log_loss
FROM usable GROUP BY ALL"""
