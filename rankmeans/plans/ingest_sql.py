"""DuckDB reference queries for the jobs in :mod:`rankmeans.plans.ingest`."""

from rankmeans.plans.shared_sql import numbers

_PARSED_LINES = f"(SELECT *, {numbers()} AS fields FROM export_lines)"

FILE_CHECKS = f"""
WITH checked AS (
    SELECT file_name, line_id, len(fields) AS n_fields,
        first(len(fields)) OVER (PARTITION BY file_name ORDER BY line_id) AS width,
        fields[2] IS NULL AS bad_scalar,
        n_fields = 0 OR n_fields < width OR list_count(fields) < n_fields AS bad_vector
    FROM {_PARSED_LINES})
SELECT file_name, count(*) AS n_lines, width::INT AS width,
    count(*) FILTER (bad_scalar) AS n_bad_scalar,
    count(*) FILTER (bad_vector) AS n_bad_vector,
    count(*) FILTER (n_fields > width) AS n_longer,
    min(line_id) FILTER (bad_scalar OR bad_vector) AS first_bad_line_id,
    n_bad_scalar = 0 AND n_lines >= 3 AS scalar_ok,
    n_bad_vector = 0 AND n_lines >= 3 AS vector_ok
FROM checked GROUP BY file_name, checked.width
"""

FIELD_PROFILE = f"""
WITH cells AS (SELECT generate_subscripts(fields, 1) - 1 AS place, unnest(fields) AS value FROM {_PARSED_LINES})
SELECT place::INT AS field_no, count(*) AS n_fields, count(value) AS n_numbers, count(DISTINCT value) AS n_distinct,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS std_dev
FROM cells GROUP BY place
"""

LOADED_LINES = f"""
WITH checked AS (
    SELECT line_id, fields,
        CASE WHEN len(fields) = 0 THEN 'empty' WHEN list_count(fields) < len(fields) THEN 'not_number'
            WHEN len(fields) < 8 THEN 'short' ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN fields END AS good
    FROM {_PARSED_LINES})
SELECT line_id, len(fields)::INT AS n_fields, status,
    (list_position(list_transform(fields, lambda x: x IS NULL), true) - 1)::INT AS bad_position,
    good[1] AS morale, good[2] AS rating, good[3] AS projects, good[4] AS workload,
    good[5] AS tenure, good[6] AS absence, good[7] AS promoted, good[8] AS remote
FROM checked
"""
