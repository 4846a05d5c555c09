"""DuckDB reference queries for :mod:`rankmeans.plans.upkeep`."""

from rankmeans.plans.shared_sql import (
    LATEST_REVIEWS,
    REVIEW_PERSONAS,
    STAFF_PERSONAS,
    STAFF_POINTS,
    nearest,
    utc_period_start,
)

CURRENT_LABELS = f"""
WITH latest AS {LATEST_REVIEWS},
present AS (
    SELECT employee_id, point, review_id FROM latest WHERE NOT erased
    UNION ALL SELECT employee_id, point, NULL FROM {STAFF_POINTS} ANTI JOIN latest USING (employee_id))
SELECT employee_id, centroid_id, distance, review_id FROM {nearest("present", "employee_id")}
"""

LABEL_FLOWS = f"""
WITH flows AS (
    SELECT old.centroid_id AS old_id, new.centroid_id AS new_id, old.coords = new.coords AS same_centroid,
        count(*) AS n_members, avg(old.distance) AS old_mean_distance, avg(new.distance) AS new_mean_distance
    FROM {STAFF_PERSONAS} old JOIN {nearest(STAFF_POINTS, "employee_id", "personas_revised")} new USING (employee_id)
    GROUP BY ALL)
SELECT old_id, new_id, n_members, n_members / sum(n_members) OVER (PARTITION BY old_id) AS share, same_centroid,
    old_mean_distance, new_mean_distance
FROM flows
"""

PERSONA_TRANSITIONS = f"""
WITH steps AS (
    SELECT employee_id, centroid_id AS to_id,
        lag(centroid_id) OVER (PARTITION BY employee_id ORDER BY reviewed_at, review_id) AS from_id
    FROM {REVIEW_PERSONAS} WHERE reviewed_at NOT NULL),
counts AS (
    SELECT from_id, to_id, count(*) AS n_transitions, count(DISTINCT employee_id) AS n_employees
    FROM steps WHERE from_id NOT NULL GROUP BY ALL)
SELECT *, n_transitions / sum(n_transitions) OVER (PARTITION BY from_id) AS share FROM counts
"""

MONTHLY_DRIFT = f"""
WITH reviewed AS (
    SELECT {utc_period_start("month", "reviewed_at")} AS month_start, centroid_id, distance
    FROM {REVIEW_PERSONAS} WHERE reviewed_at NOT NULL),
months AS (SELECT month_start, count(*) AS n FROM reviewed GROUP BY ALL),
baseline AS (
    SELECT centroid_id, count(*) / sum(count(*)) OVER () AS usual FROM {STAFF_PERSONAS} GROUP BY centroid_id),
shares AS (
    SELECT month_start, centroid_id, count(distance) AS n_members, count(distance) / n AS share,
        coalesce(usual, 0) AS baseline_share, avg(distance) AS mean_distance
    FROM months JOIN centroid_sets ON set_name = 'personas'
        LEFT JOIN reviewed USING (month_start, centroid_id) LEFT JOIN baseline USING (centroid_id)
    GROUP BY month_start, centroid_id, n, usual)
SELECT *, sum(abs(share - baseline_share)) OVER (PARTITION BY month_start) / 2 AS drift FROM shares
"""
