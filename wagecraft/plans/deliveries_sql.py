"""DuckDB reference SQL for the ``deliveries`` queries."""

from wagecraft.plans.postings_sql import CATEGORIES

_FIELD = '("([^"]|"")*"|[^",]*)'
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# CTEs that split each non-empty line into unquoted ``fields``; ``present`` maps null tokens to NULL.
_WITH_FIELDS = f"""
WITH texts AS (
    SELECT *, CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279))
        THEN line_text[2:] ELSE line_text END AS body
    FROM csv_lines
),
unquoted AS (
    SELECT *, CASE WHEN regexp_full_match(body, '{_FIELD}(,{_FIELD})*') THEN [
        CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(body || ',', '{_FIELD},', 1)
    ] END AS fields
    FROM texts WHERE body <> ''
),
lines AS (
    SELECT *, [
        CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan')
            THEN f END
        FOR f IN fields
    ] AS present
    FROM unquoted
)
"""


def _parse_integer_sql(field: str) -> str:
    return rf"try_cast(regexp_extract({field}, '^ *([+-]?[0-9]{{1,18}})(\.0)? *$', 1) AS BIGINT)"


PARSED_LINES = f"""
{_WITH_FIELDS},
checked AS (
    SELECT *, file_name = 'train_salaries.csv' AS is_label,
        fields IS NULL OR len(fields) > CASE WHEN is_label THEN 2 ELSE 8 END AS malformed,
        CASE WHEN NOT malformed AND NOT is_label THEN present END AS posting,
        CASE WHEN NOT malformed AND is_label THEN present END AS pay
    FROM lines WHERE line_no <> 1
)
SELECT line_id, file_name, malformed, coalesce(posting[1], pay[1]) AS job_id,
    {", ".join(f"posting[{i}] AS {name}" for i, name in enumerate(CATEGORIES, 2))},
    {_parse_integer_sql("posting[7]")} AS years_experience,
    {_parse_integer_sql("posting[8]")} AS miles_from_metropolis,
    {_parse_integer_sql("pay[2]")} AS salary
FROM checked
"""

INFERRED_SCHEMAS = rf"""
{_WITH_FIELDS},
headers AS (
    SELECT delivery_id, file_name, len(fields) AS width, unnest(fields) AS column_name,
        generate_subscripts(fields, 1)::INT AS column_no
    FROM lines WHERE line_no = 1
),
cells AS (
    SELECT h.*, d.line_id, d.present[h.column_no] AS cell
    FROM headers h LEFT JOIN lines d
        ON d.delivery_id = h.delivery_id AND d.file_name = h.file_name
        AND d.line_no <> 1 AND len(d.fields) <= h.width
)
SELECT delivery_id, file_name, column_no, column_name,
    CASE
        WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]{{1,18}} *')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, ' *{_DECIMAL} *')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS n_present, count(line_id) - count(cell) AS n_missing
FROM cells
GROUP BY ALL
"""
