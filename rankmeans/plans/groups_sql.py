"""DuckDB reference queries for the jobs in :mod:`rankmeans.plans.groups`."""

from rankmeans.plans.shared_sql import SKILL_POINTS

DEPARTMENT_CENTROIDS = f"""
WITH scores AS (
    SELECT employer_id, coalesce(department, '') AS department, unnest(range(32))::INT AS dim, unnest(point) AS score
    FROM {SKILL_POINTS} JOIN staff USING (employee_id))
SELECT employer_id, department, dim, avg(score) AS centroid, count(*) AS n_members FROM scores GROUP BY ALL
"""
