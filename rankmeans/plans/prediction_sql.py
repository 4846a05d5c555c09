"""DuckDB reference queries for :mod:`rankmeans.plans.prediction`."""

from rankmeans.plans.shared_sql import STAFF_POINTS

PREDICTED_OUTCOMES = f"""
WITH cells AS (SELECT employee_id, resigned, unnest(range(5)) AS dim, unnest(point) AS value FROM {STAFF_POINTS}),
scales AS (SELECT dim, stddev_pop(value) AS scale FROM cells WHERE resigned NOT NULL GROUP BY dim),
scaled AS (
    SELECT employee_id, resigned, dim, CASE WHEN scale > 0 THEN value / scale ELSE 0 END AS value
    FROM cells JOIN scales USING (dim)),
means AS (SELECT resigned AS predicted, dim, avg(value) AS mean FROM scaled WHERE resigned NOT NULL GROUP BY ALL),
distances AS (
    SELECT employee_id, predicted, sqrt(sum((value - mean) * (value - mean))) AS distance
    FROM scaled JOIN means USING (dim) WHERE resigned IS NULL GROUP BY ALL)
SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY distance, predicted DESC) = 1
"""
