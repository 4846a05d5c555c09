"""DuckDB reference queries for :mod:`rankmeans.plans.ranks`."""

from rankmeans.plans.shared_sql import SKILL_POINTS

_RANKED_PAY = """(
    SELECT employee_id, pay, row_number() OVER (ORDER BY pay, employee_id) - 1 AS rank_no, count(*) OVER () AS n
    FROM staff WHERE isfinite(pay))"""

PAY_SECTIONS = f"""
SELECT employee_id, pay, rank_no, CASE WHEN n >= 3 THEN least(2, rank_no // (n // 3)) END::INT AS section_no
FROM {_RANKED_PAY}
"""

PAY_SEEDS = f"""
WITH candidates AS (
    SELECT k, n, rank_no, pay, n // k AS size, rank_no - size // 2 AS start
    FROM {_RANKED_PAY} JOIN range(1, 11) ks(k) ON k <= n)
SELECT k::INT AS k, (row_number() OVER (PARTITION BY k ORDER BY rank_no) - 1)::INT AS seed_no,
    size AS section_size, rank_no, pay AS seed
FROM candidates WHERE start = 0 OR (start > 0 AND (n - start) % size = 0)
"""

SKILL_RANKS = f"""
SELECT employee_id, dim, score, row_number() OVER (PARTITION BY dim ORDER BY score, employee_id) - 1 AS rank_no
FROM (SELECT employee_id, (generate_subscripts(point, 1) - 1)::INT AS dim, unnest(point) AS score FROM {SKILL_POINTS})
"""

SKILL_SEEDS = f"""
WITH ranked AS (SELECT *, count(*) OVER (PARTITION BY dim) AS n FROM ({SKILL_RANKS})),
candidates AS (SELECT *, n // 8 AS size, rank_no - size // 2 AS start FROM ranked WHERE n >= 8)
SELECT (start // size)::INT AS seed_no, dim, rank_no, score AS seed
FROM candidates WHERE start >= 0 AND start % size = 0 AND start < n - size
"""

LINEITEM_PERCENTILES = """
WITH cells AS (
    UNPIVOT (SELECT l_quantity, l_extendedprice, l_discount, l_tax FROM lineitem) ON COLUMNS(*)
    INTO NAME column_name VALUE ranked_value),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY ranked_value) - 1 AS rank_no
    FROM cells WHERE isfinite(ranked_value)),
wanted AS (
    SELECT column_name, pct, pct * (n - 1) // 100 AS rank_no
    FROM (SELECT column_name, count(*) AS n, unnest(range(101)) AS pct FROM ranked GROUP BY column_name))
SELECT column_name, pct::INT AS pct, rank_no, ranked_value FROM wanted JOIN ranked USING (column_name, rank_no)
"""
