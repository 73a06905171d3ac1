"""Shared CTEs and expressions for the DuckDB reference SQL.

The reference SQL favours readability over performance and shares no expressions with the Spark code.
"""

from collections.abc import Iterable

from auscult.schema import CATEGORY_MAX_CODES, FEATURES, FIELDS, NUMERIC_FIELDS


def render_per_field(
    template: str, fields: Iterable[str], separator: str = ", "
) -> str:
    """Render and join a template per field: ``{f}`` name, ``{top}`` max code, ``{at}`` 1-based index."""
    return separator.join(
        template.format(
            f=name, top=CATEGORY_MAX_CODES.get(name, 1), at=FIELDS.index(name) + 1
        )
        for name in fields
    )


def number(field: str, text_expr: str) -> str:
    """Return SQL that parses ``text_expr`` as the field's numeric type, or NULL on failure."""
    if field == "oldpeak":
        pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity"
        sql_type = "DOUBLE"
    else:
        pattern, sql_type = r"[+-]?\d+", "BIGINT"
    trimmed = f"trim({text_expr}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS {sql_type}) END"


FINITE_PREDICATE = render_per_field("isfinite({f}::DOUBLE)", NUMERIC_FIELDS, " AND ")
IN_RANGE_PREDICATE = render_per_field(
    "{f} BETWEEN 0 AND {top}", CATEGORY_MAX_CODES, " AND "
)
VALID_PREDICATE = f"coalesce({FINITE_PREDICATE} AND {IN_RANGE_PREDICATE}, false)"

CONFUSION_COUNT_EXPRS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn"""

METRIC_EXPRS = """
    (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
    tp / nullif(tp + fn, 0) AS sensitivity,
    tn / nullif(tn + fp, 0) AS specificity,
    tp / nullif(tp + fp, 0) AS "precision",
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1"""

EXAMS_CTE = f"""exams AS (
    SELECT *, output AS label, {VALID_PREDICATE} AS is_valid,
        (('0x' || left(md5('split42:' || record_id), 8))::BIGINT % 100)::INT AS bucket,
        if(bucket < 75, 'train', 'test') AS split
    FROM exam_records)"""

USABLE_SCORES_CTE = """usable AS (
    SELECT *, (score > 0.5)::INT AS prediction
    FROM score_log WHERE label IN (0, 1) AND score BETWEEN 0 AND 1)"""

MESSAGES_CTE = f"""bodies AS MATERIALIZED (
    SELECT * EXCLUDE (text),
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS body
    FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
), texts AS MATERIALIZED (
    SELECT *, body IS NULL AS malformed, {render_per_field("body ->> '$.{f}' AS {f}_text", FIELDS)} FROM bodies
), messages AS MATERIALIZED (
    SELECT *, output AS label, {VALID_PREDICATE} AS is_valid
    FROM (SELECT *, {", ".join(f"{number(f, f + '_text')} AS {f}" for f in FIELDS)} FROM texts))"""

LATEST_MESSAGE_PREDICATE = """1 = row_number() OVER (
    PARTITION BY exam_id ORDER BY coalesce(m.sent_at, m.received_at) DESC, message_id DESC)"""

LATEST_REPORTS_CTE = """reported AS (
    SELECT * FROM outcome_reports WHERE exam_id IS NOT NULL AND label IN (0, 1)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY exam_id ORDER BY reported_at DESC NULLS LAST, report_id DESC))"""


def csv_lines_cte(table: str) -> str:
    """Build the ``lines`` CTE, which splits each CSV line and parses its fields by position."""
    field_exprs = (
        f"{number(name, f'cells[{position}]')} AS {name}"
        for position, name in enumerate(FIELDS, 1)
    )
    return f"""cut AS MATERIALIZED (
        SELECT *, line_no > 1 AND trim(line, ' ') != '' AS is_data,
            [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
             FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
        FROM {table}
    ), lines AS MATERIALIZED (
        SELECT *, output AS label, {VALID_PREDICATE} AS is_valid
        FROM (SELECT *, {", ".join(field_exprs)} FROM cut))"""


def scored(table: str, *model_names: str) -> str:
    """Build the ``scored`` CTE of probabilities per valid row and model. Requires WITH RECURSIVE."""
    feature_entries = render_per_field("'{f}': {f}::DOUBLE", FEATURES)

    def build_linear_layer(layer: int, inputs: str) -> str:
        return f"""[list_dot_product(layers[{layer}].weights[j], {inputs})
            + layers[{layer}].biases[j]
            FOR j IN generate_series(1, len(layers[{layer}].biases))]"""

    return f"""models AS (
        SELECT * FROM saved_models WHERE list_contains({list(model_names)}, model_name)
    ), numbered AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_id, MAP {{{feature_entries}}} AS x FROM {table} WHERE is_valid
    ), vectors AS MATERIALIZED (
        SELECT row_id, model_name,
            flatten([[(x[c.field] = i)::DOUBLE FOR i IN range(c.width)] FOR c IN code_widths])
            || [(x[r.field] - r.lo) / (r.hi - r.lo) FOR r IN ranges] AS vector
        FROM numbered, models
    ), tree_nodes AS MATERIALIZED (
        SELECT model_name, unnest(nodes, recursive := true) FROM models
    ), walks AS (
        SELECT row_id, vector, t.* FROM vectors JOIN tree_nodes t USING (model_name) WHERE node = 0
        UNION ALL
        SELECT w.row_id, w.vector, t.* FROM walks w JOIN tree_nodes t
            ON t.model_name = w.model_name AND t.tree = w.tree AND w.slot IS NOT NULL
            AND t.node = if(w.vector[w.slot + 1] <= w.threshold, w.left_node, w.right_node)
    ), first_layer AS (
        SELECT row_id, model_name, [1 / (1 + exp(-z)) FOR z IN {build_linear_layer(1, "vector")}] AS signal
        FROM vectors JOIN models USING (model_name) WHERE kind = 'perceptron'
    ), second_layer AS (
        SELECT row_id, model_name, [1 / (1 + exp(-z)) FOR z IN {build_linear_layer(2, "signal")}] AS signal
        FROM first_layer JOIN models USING (model_name)
    ), chances AS (
        SELECT row_id, model_name, -z AS raw_0, z AS raw_1, 1 / (1 + exp(-z)) AS probability
        FROM (
            SELECT *, list_sum([p[1] * p[2] FOR p IN list_zip(weights, vector)]) + intercept AS z
            FROM vectors JOIN models USING (model_name) WHERE kind = 'logistic')
        UNION ALL
        SELECT row_id, model_name, sum(1 - share), sum(share), avg(share ORDER BY tree)
        FROM walks WHERE slot IS NULL GROUP BY ALL
        UNION ALL
        SELECT row_id, model_name, z[1], z[2], 1 / (1 + exp(z[1] - z[2]))
        FROM (SELECT *, {build_linear_layer(3, "signal")} AS z FROM second_layer JOIN models USING (model_name))
    ), scored AS MATERIALIZED (
        SELECT *, (probability > 0.5)::DOUBLE AS prediction
        FROM numbered JOIN chances USING (row_id))"""


def areas(table: str, group_keys: str, score_col: str) -> str:
    """Build the ``areas`` CTE of label counts and ROC AUC per group, using the rank-sum formula."""
    return f"""areas AS (
        SELECT {group_keys}, count(*) FILTER (label = 1) AS positives,
            count(*) FILTER (label = 0) AS negatives,
            (sum(mid_rank * label) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY {score_col})
                + (count(*) OVER (PARTITION BY {group_keys}, {score_col}) - 1) / 2 AS mid_rank
            FROM {table})
        GROUP BY {group_keys})"""
