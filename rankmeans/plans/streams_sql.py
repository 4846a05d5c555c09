"""DuckDB reference queries for the final output of :mod:`rankmeans.plans.streams`, treating all input as one batch."""

from rankmeans.plans.shared_sql import (
    EXPORT_BANDS,
    LATEST_REVIEWS,
    REVIEW_PERSONAS,
    nearest,
    utc_period_start,
)

EMPLOYER_BAND_TOTALS = f"""
SELECT employer_id, centroid_id, count(*) AS n_members, avg(rating::DOUBLE) AS mean_value,
    max(landed_at) AS last_landed_at
FROM {EXPORT_BANDS} GROUP BY ALL
"""

LABELLED_REVIEWS = (
    f"SELECT review_id, employee_id, centroid_id, distance FROM {REVIEW_PERSONAS}"
)

WEEKLY_TOTALS = f"""
SELECT {utc_period_start("week", "reviewed_at")} AS week_start, centroid_id, count(*) AS n_members,
    sum(distance * distance) AS sse, max(distance) AS max_distance
FROM {REVIEW_PERSONAS} WHERE epoch_us(entered_at) - epoch_us(reviewed_at) <= 336 * 3600000000 GROUP BY ALL
"""

CURRENT_MEANS = f"""
WITH present AS (SELECT * FROM {LATEST_REVIEWS} WHERE NOT erased),
cells AS (
    SELECT centroid_id, unnest(range(5))::INT AS dim, unnest(point) AS value FROM {nearest("present", "employee_id")})
SELECT centroid_id, dim, count(*) AS n_members, avg(value) AS mean_value FROM cells GROUP BY ALL
"""

PERSONA_MOVES = f"""
WITH accepted AS (
    SELECT * FROM {REVIEW_PERSONAS}
    QUALIFY reviewed_at = max(reviewed_at) OVER (PARTITION BY employee_id ORDER BY entered_at, review_id))
SELECT review_id, employee_id,
    lag(centroid_id) OVER (PARTITION BY employee_id ORDER BY entered_at, review_id) AS from_id, centroid_id AS to_id
FROM accepted QUALIFY from_id <> to_id
"""
