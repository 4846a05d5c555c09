"""DuckDB reference queries for :mod:`rankmeans.plans.quality`."""

from rankmeans.plans.shared_sql import STAFF_PERSONAS, STAFF_POINTS, euclidean, nearest

PERSONA_COSTS = f"""
WITH labelled AS (
    SELECT centroid_id, distance FROM {STAFF_PERSONAS}
    UNION ALL SELECT centroid_id, distance FROM {nearest(STAFF_POINTS, "employee_id", "personas_revised")}),
costs AS (
    SELECT centroid_id, set_name, count(distance) AS n_members, coalesce(sum(distance * distance), 0) AS sse,
        avg(distance) AS mean_distance, max(distance) AS radius
    FROM centroid_sets LEFT JOIN labelled USING (centroid_id)
    WHERE set_name IN ('personas', 'personas_revised') GROUP BY ALL)
SELECT *, sum(sse) OVER (PARTITION BY set_name) AS set_sse FROM costs
"""

PERSONA_OVERLAPS = f"""
WITH labelled AS {STAFF_PERSONAS},
means AS (
    SELECT centroid_id, [avg(point[1]), avg(point[2]), avg(point[3]), avg(point[4]), avg(point[5])] AS mean
    FROM labelled GROUP BY ALL),
clusters AS (
    SELECT centroid_id, mean, count(*) AS n_members, avg({euclidean("point", "mean")}) AS scatter
    FROM labelled JOIN means USING (centroid_id) GROUP BY ALL),
rivals AS (
    SELECT own.centroid_id, own.n_members, own.scatter, other.centroid_id AS rival_id,
        (own.scatter + other.scatter) / {euclidean("own.mean", "other.mean")} AS overlap
    FROM clusters own LEFT JOIN clusters other ON own.centroid_id <> other.centroid_id
    QUALIFY row_number() OVER (PARTITION BY own.centroid_id ORDER BY overlap DESC, rival_id DESC) = 1)
SELECT *, avg(overlap) OVER () AS overall_index FROM rivals
"""
