"""DuckDB SQL equivalents of the scoring queries."""

from auscult.plans.inputs_sql import (
    CONFUSION_COUNT_EXPRS,
    EXAMS_CTE,
    FINITE_PREDICATE,
    MESSAGES_CTE,
    METRIC_EXPRS,
    LATEST_REPORTS_CTE,
    LATEST_MESSAGE_PREDICATE,
    VALID_PREDICATE,
    areas,
    render_per_field,
    scored,
)
from auscult.schema import (
    CATEGORY_MAX_CODES,
    FEATURES,
    NUMERIC_FIELDS,
    UNIDENTIFIED_PATIENT_IDS,
)

_SELECT_SCORES = "SELECT record_id, label, probability, prediction FROM scored"

BATCH_SCORE_LOGISTIC = f"""
WITH RECURSIVE {EXAMS_CTE}, measured AS (SELECT * REPLACE ({FINITE_PREDICATE} AS is_valid) FROM exams),
{scored("measured", "logistic_numeric")} {_SELECT_SCORES}"""

BATCH_SCORE_FOREST = (
    f"WITH RECURSIVE {EXAMS_CTE}, {scored('exams', 'forest')} {_SELECT_SCORES}"
)
BATCH_SCORE_PERCEPTRON = (
    f"WITH RECURSIVE {EXAMS_CTE}, {scored('exams', 'perceptron')} {_SELECT_SCORES}"
)

RAW_PREDICTIONS = f"""
WITH RECURSIVE {EXAMS_CTE},
{scored("exams", "logistic_numeric", "logistic_full", "forest", "perceptron")}
SELECT model_name, record_id, label, raw_0, raw_1, probability, prediction FROM scored"""

PREVIEW_SCORES = f"""
WITH RECURSIVE {EXAMS_CTE}, {scored("exams", "logistic_full")} {_SELECT_SCORES} ORDER BY record_id LIMIT 20"""

TOP_RISK_PER_CLINIC = f"""
WITH RECURSIVE {EXAMS_CTE}, {scored("exams", "logistic_full")}
SELECT record_id, clinic_id,
    row_number() OVER (PARTITION BY clinic_id ORDER BY probability DESC, record_id)::INT
        AS risk_rank,
    patient_id, probability
FROM scored QUALIFY risk_rank <= 20"""

ENSEMBLE_SCORE = f"""
WITH RECURSIVE {EXAMS_CTE}, {scored("exams", "logistic_full", "forest", "perceptron")}
SELECT record_id, avg(s.probability) AS probability,
    (avg(s.probability) > 0.5)::DOUBLE AS prediction, sum(s.prediction)::INT AS votes,
    min(s.probability) AS lowest, max(s.probability) AS highest
FROM scored s GROUP BY record_id"""

SCORE_REASONS = f"""
WITH RECURSIVE {EXAMS_CTE}, {scored("exams", "logistic_full")}, slots AS (
    SELECT record_id, prediction, unnest(vector) AS value, unnest(weights) AS weight,
        unnest(range(len(weights))) AS slot,
        unnest(flatten([[c.field FOR i IN range(c.width)] FOR c IN code_widths])
            || [r.field FOR r IN ranges]) AS feature
    FROM scored JOIN vectors USING (row_id, model_name) JOIN models USING (model_name)
), contributions AS (
    SELECT record_id, feature, sum(weight * (value - mean)) AS contribution
    FROM slots JOIN (SELECT slot, avg(value) AS mean FROM slots GROUP BY slot) USING (slot)
    WHERE prediction = 1 GROUP BY record_id, feature)
SELECT record_id,
    row_number() OVER (PARTITION BY record_id ORDER BY contribution DESC, feature)::INT
        AS reason_rank,
    feature, contribution
FROM contributions QUALIFY reason_rank <= 3"""

RESCORE_AND_MERGE = f"""
WITH RECURSIVE {EXAMS_CTE}, {scored("exams", "logistic_numeric", "logistic_full")},
earlier AS (
    SELECT * FROM scored WHERE model_name = 'logistic_numeric' AND loaded_at < '2024-10-01'),
later AS (SELECT * FROM scored WHERE model_name = 'logistic_full')
SELECT record_id,
    CASE WHEN e.prediction IS NULL THEN 'inserted'
        WHEN e.prediction != l.prediction THEN 'updated' ELSE 'kept' END AS action,
    if(action = 'kept', e.model_name, l.model_name) AS model_name,
    if(action = 'kept', e.probability, l.probability) AS probability,
    l.prediction
FROM later l LEFT JOIN earlier e USING (record_id)"""

SAVED_MODEL_REPORT = f"""
WITH RECURSIVE {EXAMS_CTE}, labelled AS (SELECT * FROM exams WHERE label IN (0, 1)),
{scored("labelled", "logistic_numeric", "logistic_full", "forest", "perceptron")},
{areas("scored", "model_name, split", "probability")}, counts AS (
    SELECT model_name, split, count(label) AS n, {CONFUSION_COUNT_EXPRS}
    FROM (SELECT model_name, unnest(['train', 'test']) AS split FROM models)
    LEFT JOIN scored USING (model_name, split) GROUP BY model_name, split)
SELECT counts.*, {METRIC_EXPRS}, auc FROM counts LEFT JOIN areas USING (model_name, split)"""

CONFIRMED_OUTCOME_REPORT = f"""
WITH RECURSIVE {MESSAGES_CTE}, {LATEST_REPORTS_CTE}, confirmed AS (
    SELECT m.* REPLACE (r.label AS label) FROM messages m JOIN reported r USING (exam_id)
    WHERE is_valid QUALIFY {LATEST_MESSAGE_PREDICATE}
), {scored("confirmed", "logistic_numeric", "logistic_full", "forest", "perceptron")},
{areas("scored", "model_name", "probability")},
counts AS (SELECT model_name, count(*) AS n, {CONFUSION_COUNT_EXPRS} FROM scored GROUP BY model_name)
SELECT counts.*, {METRIC_EXPRS}, auc FROM counts JOIN areas USING (model_name)"""

PARTIAL_DEPENDENCE = f"""
WITH RECURSIVE {EXAMS_CTE}, {scored("exams", "logistic_full")}, grid AS (
    SELECT c.field AS feature, unnest(range(c.width + 1))::DOUBLE AS value
    FROM (SELECT unnest(code_widths) AS c FROM models)
    UNION ALL
    SELECT r.field, r.lo + unnest(range(5)) / 4 * (r.hi - r.lo)
    FROM (SELECT unnest(ranges) AS r FROM models)
), overrides AS MATERIALIZED (
    SELECT feature, value, weights, intercept,
        flatten([[if(c.field = feature, (value = i)::DOUBLE, NULL) FOR i IN range(c.width)]
            FOR c IN code_widths])
        || [if(r.field = feature, (value - r.lo) / (r.hi - r.lo), NULL) FOR r IN ranges] AS forced
    FROM grid, models)
SELECT feature, value,
    avg(1 / (1 + exp(-intercept - list_sum(
        [p[1] * coalesce(p[2], p[3]) FOR p IN list_zip(weights, forced, vector)]))))
        AS mean_probability
FROM vectors, overrides GROUP BY feature, value"""

_MEAN_TEMPLATE = "(SELECT avg({f}) FROM exam_records WHERE isfinite({f}::DOUBLE))"
_MODE_TEMPLATE = """(SELECT {f} FROM exam_records WHERE {f} BETWEEN 0 AND {top}
    GROUP BY {f} ORDER BY count(*) DESC, {f} LIMIT 1)"""

SCORE_INCOMPLETE_MESSAGES = f"""
WITH RECURSIVE {MESSAGES_CTE}, usual AS (
    SELECT {render_per_field(_MEAN_TEMPLATE + " AS {f}", NUMERIC_FIELDS)}, {render_per_field(_MODE_TEMPLATE + " AS {f}", CATEGORY_MAX_CODES)}
), gaps AS (
    SELECT message_id, {render_per_field("if(isfinite({f}::DOUBLE), {f}, NULL) AS {f}", NUMERIC_FIELDS)},
        {render_per_field("if({f} BETWEEN 0 AND {top}, {f}, NULL) AS {f}", CATEGORY_MAX_CODES)}
    FROM messages WHERE NOT malformed AND NOT is_valid
), filled AS (
    SELECT *, {VALID_PREDICATE} AS is_valid FROM (
        SELECT message_id, {render_per_field("(gaps.{f} IS NULL)::INT", FEATURES, " + ")} AS n_missing,
            {render_per_field("coalesce(gaps.{f}, usual.{f}) AS {f}", FEATURES)}
        FROM gaps, usual)
), {scored("filled", "logistic_full")}
SELECT message_id, n_missing, probability, prediction FROM scored"""

CORRECTED_PREDICTIONS = f"""
WITH RECURSIVE {MESSAGES_CTE}, {scored("messages", "logistic_full")}, histories AS (
    SELECT exam_id,
        list(message_id ORDER BY coalesce(sent_at, received_at), message_id) AS ids,
        list(probability ORDER BY coalesce(sent_at, received_at), message_id) AS risks
    FROM scored WHERE exam_id IS NOT NULL GROUP BY exam_id)
SELECT exam_id, ids[1] AS first_message_id, risks[1] AS first_probability,
    ids[-1] AS last_message_id, risks[-1] AS last_probability
FROM histories WHERE (risks[1] > 0.5) != (risks[-1] > 0.5)"""

RISK_TRANSITIONS = f"""
WITH RECURSIVE {EXAMS_CTE}, {scored("exams", "logistic_full")}, visits AS (
    SELECT *, dense_rank() OVER (PARTITION BY patient_id ORDER BY examined_at::DATE) AS visit
    FROM scored WHERE patient_id IS NOT NULL AND examined_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY patient_id, examined_at::DATE ORDER BY examined_at DESC, record_id DESC))
SELECT a.patient_id NOT IN {list(UNIDENTIFIED_PATIENT_IDS)} AS identified,
    a.prediction AS previous_prediction, b.prediction, count(*) AS n,
    avg(b.examined_at::DATE - a.examined_at::DATE) AS mean_days,
    avg(b.probability - a.probability) AS mean_change
FROM visits a JOIN visits b ON a.patient_id = b.patient_id AND a.visit + 1 = b.visit
GROUP BY ALL"""
