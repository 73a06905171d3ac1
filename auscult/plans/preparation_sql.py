"""DuckDB reference SQL for the preparation queries."""

from auscult.plans.inputs_sql import EXAMS_CTE, render_per_field
from auscult.schema import CATEGORY_MAX_CODES, FEATURES, FIELDS, NUMERIC_FIELDS

_MIN_MAX_TEMPLATE = "if({f}_lo = {f}_hi, 0.5, ({f} - {f}_lo) / ({f}_hi - {f}_lo))"
_ONE_HOT_TEMPLATE = "[({f} = i)::DOUBLE FOR i IN range({f}_width)]"
_FITTED_CTE = f"""fitted AS (
    SELECT count(*) AS n_train,
        {render_per_field("min({f})::DOUBLE AS {f}_lo, max({f})::DOUBLE AS {f}_hi", NUMERIC_FIELDS)},
        {render_per_field("max({f}) AS {f}_width", CATEGORY_MAX_CODES)}
    FROM exams WHERE is_valid AND split = 'train')"""

SPLIT_BY_RECORD_KEY = (
    f"WITH {EXAMS_CTE} SELECT record_id, bucket, split, label FROM exams"
)

DROP_INCOMPLETE_RECORDS = f"""
SELECT record_id, {render_per_field("{f}", FEATURES)}, output AS label FROM exam_records
WHERE {render_per_field("{f} IS NOT NULL", FIELDS, " AND ")} AND NOT isnan(oldpeak)"""

_TRAIN_MEAN_TEMPLATE = "(SELECT avg({f}) FROM present WHERE split = 'train')"
_TRAIN_MODE_TEMPLATE = """(SELECT {f} FROM present WHERE split = 'train' AND {f} IS NOT NULL
    GROUP BY {f} ORDER BY count(*) DESC, {f} LIMIT 1)"""

IMPUTE_MISSING_VALUES = f"""
WITH {EXAMS_CTE}, present AS (
    SELECT record_id, split,
        {render_per_field("if(isfinite({f}::DOUBLE), {f}::DOUBLE, NULL) AS {f}", NUMERIC_FIELDS)},
        {render_per_field("if({f} BETWEEN 0 AND {top}, {f}, NULL) AS {f}", CATEGORY_MAX_CODES)}
    FROM exams)
SELECT record_id, split,
    {render_per_field("coalesce(p.{f}, " + _TRAIN_MEAN_TEMPLATE + ") AS {f}", NUMERIC_FIELDS)},
    {render_per_field("coalesce(p.{f}, " + _TRAIN_MODE_TEMPLATE + ") AS {f}", CATEGORY_MAX_CODES)},
    {render_per_field("(p.{f} IS NULL)::INT", FEATURES, " + ")} AS n_missing
FROM present p"""

MIN_MAX_SCALE = f"""
WITH {EXAMS_CTE}, {_FITTED_CTE}
SELECT record_id, split, {render_per_field(_MIN_MAX_TEMPLATE + " AS {f}", NUMERIC_FIELDS)}
FROM exams, fitted WHERE is_valid AND n_train > 0"""

ONE_HOT_ENCODE = f"""
WITH {EXAMS_CTE}, {_FITTED_CTE}
SELECT record_id, split,
    {render_per_field("if({f} BETWEEN 0 AND {f}_width, " + _ONE_HOT_TEMPLATE + ", NULL) AS {f}_ohe", CATEGORY_MAX_CODES)}
FROM exams, fitted"""

FEATURE_VECTORS = f"""
WITH {EXAMS_CTE}, {_FITTED_CTE}
SELECT record_id, split, label,
    {render_per_field(_ONE_HOT_TEMPLATE, CATEGORY_MAX_CODES, " || ")} || [{render_per_field(_MIN_MAX_TEMPLATE, NUMERIC_FIELDS)}] AS features
FROM exams, fitted WHERE is_valid AND {render_per_field("{f} <= {f}_width", CATEGORY_MAX_CODES, " AND ")}"""

_CATEGORY_TEMPLATE = (
    "SELECT '{f}' AS field, lower(trim({f}, ' ')) AS category FROM forms"
)
_DICTIONARY_CTE = f"""dictionary AS (
    SELECT field, category,
        row_number() OVER (PARTITION BY field ORDER BY category) - 1 AS category_index,
        count(*) AS n_forms
    FROM ({render_per_field(_CATEGORY_TEMPLATE, CATEGORY_MAX_CODES, " UNION ALL ")})
    WHERE category != '' GROUP BY field, category)"""

INDEX_CATEGORIES = f"""
WITH forms AS (SELECT DISTINCT * FROM intake_forms), {_DICTIONARY_CTE}
SELECT * FROM dictionary"""

_IMPUTE_TEMPLATE = """if(isfinite({f}::DOUBLE), {f},
    (SELECT avg({f}) FROM forms WHERE isfinite({f}::DOUBLE))) AS {f}"""
_CATEGORY_INDEX_TEMPLATE = """coalesce(
    (SELECT category_index FROM dictionary
        WHERE field = '{f}' AND category = lower(trim({f}, ' '))),
    (SELECT category_index FROM dictionary
        WHERE field = '{f}' ORDER BY n_forms DESC, category LIMIT 1)
) AS {f}"""
_RANGE_TEMPLATE = """min({f}) FILTER (isfinite({f}::DOUBLE)) AS {f}_lo,
    max({f}) FILTER (isfinite({f}::DOUBLE)) AS {f}_hi"""

PREPARE_INTAKE_FORMS = f"""
WITH forms AS (SELECT DISTINCT * FROM intake_forms WHERE output IN (0, 1)), {_DICTIONARY_CTE},
filled AS (SELECT * REPLACE ({render_per_field(_IMPUTE_TEMPLATE, NUMERIC_FIELDS)}) FROM forms),
ranges AS (SELECT {render_per_field(_RANGE_TEMPLATE, NUMERIC_FIELDS)} FROM forms)
SELECT form_id, {render_per_field(_MIN_MAX_TEMPLATE + " AS {f}", NUMERIC_FIELDS)}, {render_per_field(_CATEGORY_INDEX_TEMPLATE, CATEGORY_MAX_CODES)}, output AS label
FROM filled, ranges"""
