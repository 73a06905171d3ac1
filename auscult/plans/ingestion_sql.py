"""DuckDB reference SQL for the ingestion queries."""

from auscult.plans.inputs_sql import (
    EXAMS_CTE,
    MESSAGES_CTE,
    csv_lines_cte,
    render_per_field,
)
from auscult.schema import CATEGORY_MAX_CODES, FEATURES, FIELDS, NUMERIC_FIELDS, TARGET

CSV_TYPED_LOAD = f"""
WITH {csv_lines_cte("training_lines")}
SELECT file_id, line_no, {render_per_field("{f}", FEATURES)}, label FROM lines WHERE is_data"""

_ALL_LINES_SUBQUERY = """(
    SELECT 'training_lines' AS source, * FROM training_lines
    UNION ALL SELECT 'replay_lines', * FROM replay_lines)"""

EXPORT_CSV_SPLITS = f"WITH {EXAMS_CTE} SELECT {', '.join(FIELDS)}, split FROM exams"

CSV_FILE_AUDIT = f"""
WITH {csv_lines_cte(_ALL_LINES_SUBQUERY)}
SELECT source, file_id,
    bool_or(line_no = 1 AND cells = {list(FIELDS)}) AS header_ok,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND len(cells) < 14) AS short_lines,
    count(*) FILTER (is_data AND len(cells) > 14) AS long_lines,
    count(*) FILTER (
        is_data AND ({render_per_field("trim(cells[{at}], ' ') != '' AND {f} IS NULL", FIELDS, " OR ")})
    ) AS unreadable_lines,
    count(*) FILTER (is_data AND is_valid AND label IN (0, 1)) AS usable_lines
FROM lines GROUP BY source, file_id"""

_FIELD_ERRORS_TEMPLATE = """
SELECT '{f}' AS field,
    count(*) FILTER (coalesce(trim({f}_text, ' '), '') = '') AS n_missing,
    count(*) FILTER (trim({f}_text, ' ') != '' AND {f} IS NULL) AS n_unreadable,
    count(*) FILTER (NOT (GOOD)) AS n_out_of_range,
    count(*) FILTER (GOOD) AS n_good
FROM messages WHERE NOT malformed"""

MESSAGE_FIELD_FAULTS = f"""
WITH {MESSAGES_CTE}
{render_per_field(_FIELD_ERRORS_TEMPLATE.replace("GOOD", "isfinite({f}::DOUBLE)"), NUMERIC_FIELDS, " UNION ALL ")}
UNION ALL
{render_per_field(_FIELD_ERRORS_TEMPLATE.replace("GOOD", "{f} BETWEEN 0 AND {top}"), [*CATEGORY_MAX_CODES, TARGET], " UNION ALL ")}"""

MESSAGE_DECODE = f"""
WITH {MESSAGES_CTE}
SELECT message_id, malformed, {render_per_field("{f}", FEATURES)}, label FROM messages"""
