"""DuckDB reference queries for :mod:`rankmeans.plans.labels`."""

from rankmeans.plans.shared_sql import (
    EXPORT_BANDS,
    MEASURE_LIST,
    SKILL_CODES,
    STAFF_PERSONAS,
    euclidean,
    format_vector_sql,
    nearest,
)

NEAREST_BANDS = f"SELECT line_id, rating, centroid_id, distance FROM {EXPORT_BANDS}"

NEAREST_PERSONAS = f"""
SELECT employee_id, centroid_id, distance, {format_vector_sql("coords")} AS centroid_label
FROM staff LEFT JOIN {STAFF_PERSONAS} USING (employee_id)
"""

NEAREST_CODES = f"SELECT employee_id, centroid_id, distance FROM {SKILL_CODES}"

BORDERLINE_STAFF = f"""
WITH with_second AS (
    SELECT employee_id, own.centroid_id, distance, other.centroid_id AS runner_up_id,
        {euclidean("point", "other.coords")} AS runner_up_distance
    FROM {STAFF_PERSONAS} own JOIN centroid_sets other ON set_name = 'personas' AND other.coords <> own.coords
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY runner_up_distance, runner_up_id DESC) = 1)
SELECT *, distance = runner_up_distance AS is_tie FROM with_second WHERE distance >= 0.9 * runner_up_distance
"""

_IMPUTED_POINT = "list_transform(known, lambda x, place: coalesce(x, coords[place]))"

IMPUTED_STAFF = f"""
WITH measured AS (
    SELECT employee_id, list_transform({MEASURE_LIST}, lambda x: CASE WHEN isfinite(x) THEN x END) AS known FROM staff),
incomplete AS (SELECT * FROM measured WHERE list_count(known) BETWEEN 1 AND 4),
placed AS (
    SELECT *, {_IMPUTED_POINT} AS filled FROM {nearest("incomplete", "employee_id", distance=euclidean(_IMPUTED_POINT, "coords"))})
SELECT employee_id, (5 - list_count(known))::INT AS n_missing, centroid_id,
    filled[1] AS morale, filled[2] AS rating, filled[3] AS projects, filled[4] AS workload, filled[5] AS tenure
FROM placed
"""
