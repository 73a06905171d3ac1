"""DuckDB SQL for the final results of the streaming queries, after all messages have arrived."""

from auscult.plans.inputs_sql import (
    MESSAGES_CTE,
    LATEST_REPORTS_CTE,
    csv_lines_cte,
    scored,
)
from auscult.schema import FEATURES

_SCORED_MESSAGES_CTE = (
    f"RECURSIVE {MESSAGES_CTE}, {scored('messages', 'logistic_full')}"
)

STREAM_SCORE_MESSAGES = f"""
WITH {_SCORED_MESSAGES_CTE}
SELECT message_id,
    CASE WHEN m.malformed THEN 'malformed'
        WHEN m.is_valid THEN 'scored' ELSE 'invalid' END AS status,
    m.label, probability, prediction
FROM messages m LEFT JOIN scored USING (message_id)"""

STREAM_RESTART_NEW_MODEL = f"""
WITH RECURSIVE {MESSAGES_CTE}, {scored("messages", "logistic_numeric", "logistic_full")}
SELECT message_id, model_name, label, probability, prediction FROM scored
WHERE model_name = if(received_at < '2025-07-01', 'logistic_numeric', 'logistic_full')"""

STREAM_SCORE_ONCE_PER_EXAM = f"""
WITH {_SCORED_MESSAGES_CTE}
SELECT message_id, exam_id, label, probability, prediction FROM scored
QUALIFY exam_id IS NULL OR message_id = min(message_id) OVER (PARTITION BY exam_id)"""

STREAM_SCORE_CSV_FOLDER = f"""
WITH RECURSIVE {csv_lines_cte("replay_lines")}, admitted AS (
    SELECT * FROM lines WHERE is_data AND file_id IN (
        SELECT file_id FROM lines WHERE line_no = 1 AND cells[1:13] = {list(FEATURES)})
), {scored("admitted", "forest")}
SELECT file_id, line_no, label, probability, prediction FROM scored"""

STREAM_RUNNING_CONFUSION = f"""
WITH {_SCORED_MESSAGES_CTE}
SELECT label, prediction, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM scored WHERE label IN (0, 1) GROUP BY label, prediction"""

STREAM_DAILY_CLINIC_RISK = f"""
WITH {_SCORED_MESSAGES_CTE}
SELECT clinic_id, coalesce(sent_at, received_at)::DATE AS day, count(*) AS n,
    count(*) FILTER (probability > 0.5) AS flagged, avg(probability) AS mean_probability
FROM scored GROUP BY ALL"""

STREAM_FEED_HEALTH = f"""
WITH {MESSAGES_CTE}
SELECT clinic_id, received_at::DATE AS day, count(*) AS n,
    count(*) FILTER (malformed) AS n_malformed,
    count(*) FILTER (NOT malformed AND NOT is_valid) AS n_invalid,
    count(*) FILTER (delay > 3600) AS n_late, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay FROM messages)
GROUP BY ALL"""

STREAM_SHADOW_MODELS = f"""
WITH RECURSIVE {MESSAGES_CTE},
{scored("messages", "logistic_numeric", "logistic_full", "forest", "perceptron")}
SELECT s.model_name, count(*) AS n, count(*) FILTER (s.prediction = 1) AS flagged,
    count(*) FILTER (s.prediction != serving.prediction) AS disagreements,
    count(*) FILTER (s.label IN (0, 1)) AS labelled,
    avg((s.prediction = s.label)::INT) FILTER (s.label IN (0, 1)) AS accuracy
FROM scored s JOIN scored serving USING (message_id) WHERE serving.model_name = 'logistic_full'
GROUP BY ALL"""

STREAM_LATEST_RISK_UPSERT = f"""
WITH {_SCORED_MESSAGES_CTE}
SELECT patient_id, message_id, clinic_id, probability, prediction,
    count(*) OVER (PARTITION BY patient_id) AS n_messages
FROM scored WHERE patient_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY patient_id ORDER BY coalesce(sent_at, received_at) DESC, message_id DESC)"""

STREAM_RISK_ALERTS = f"""
WITH {_SCORED_MESSAGES_CTE}
SELECT message_id, patient_id, probability, lag(message_id) OVER patient AS previous_message_id,
    lag(probability) OVER patient AS previous_probability
FROM scored WHERE patient_id IS NOT NULL
WINDOW patient AS (PARTITION BY patient_id ORDER BY message_id)
QUALIFY probability > 0.5 AND coalesce(previous_probability, 0) <= 0.5"""

STREAM_OUTCOME_JOIN = f"""
WITH {_SCORED_MESSAGES_CTE}
SELECT message_id, report_id, exam_id, r.label, probability, prediction,
    prediction = r.label AS correct
FROM scored JOIN (SELECT DISTINCT * FROM outcome_reports) r USING (exam_id)
WHERE r.label IN (0, 1) AND reported_at BETWEEN sent_at AND sent_at + INTERVAL 30 DAYS"""

MERGE_OUTCOME_LABELS = f"""
WITH {MESSAGES_CTE}, sent AS (
    SELECT exam_id, arg_max(label, message_id) AS message_label
    FROM messages WHERE exam_id IS NOT NULL AND label IN (0, 1) GROUP BY exam_id
), {LATEST_REPORTS_CTE}
SELECT exam_id, coalesce(label, message_label) AS label,
    if(report_id IS NULL, 'message', 'report') AS source, report_id, message_label
FROM sent FULL JOIN reported USING (exam_id)"""
