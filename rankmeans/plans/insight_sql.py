"""DuckDB reference queries for the jobs in :mod:`rankmeans.plans.insight`."""

from rankmeans.plans.shared_sql import SKILL_CODES, STAFF_PERSONAS

STAFF_OUTLIERS = f"""
WITH labelled AS {STAFF_PERSONAS},
cutoffs AS (
    SELECT centroid_id, list(distance ORDER BY distance)[99 * (count(*) - 1) // 100 + 1] AS cutoff
    FROM labelled GROUP BY centroid_id)
SELECT employee_id, centroid_id, distance, cutoff FROM labelled JOIN cutoffs USING (centroid_id) WHERE distance > cutoff
"""

CODE_EXEMPLARS = f"""
SELECT centroid_id, row_number() OVER (PARTITION BY centroid_id ORDER BY distance, employee_id)::INT AS place,
    employee_id, distance, count(*) OVER (PARTITION BY centroid_id) AS n_members
FROM {SKILL_CODES} QUALIFY place <= 3
"""

ATTRITION_RATES = f"""
WITH counts AS (
    SELECT coalesce(sector, 'unknown') AS sector, centroid_id, count(*) AS n_members, count(resigned) AS n_known,
        count(*) FILTER (resigned) AS n_resigned
    FROM {STAFF_PERSONAS} LEFT JOIN employers USING (employer_id) GROUP BY ALL)
SELECT *, n_resigned / nullif(n_known, 0) AS resign_rate,
    resign_rate / nullif(sum(n_resigned) OVER whole / nullif(sum(n_known) OVER whole, 0), 0) AS lift
FROM counts WINDOW whole AS (PARTITION BY sector)
"""
