"""DuckDB reference queries for the jobs in :mod:`rankmeans.plans.files`."""

from rankmeans.plans.shared_sql import (
    FIELDS,
    STAFF_PERSONAS,
    format_vector_sql,
    nearest,
    format_number_sql,
)

_RATED_STAFF = "(SELECT * FROM staff WHERE isfinite(rating))"
_STAFF_BANDS = nearest(
    _RATED_STAFF, "employee_id", "rating_bands", "abs(rating - coords[1])"
)

LINES_BY_FIELD_COUNT = f"""
SELECT len({FIELDS})::INT AS n_fields, count(*) AS n_lines, max(length(line))::INT AS longest_line
FROM export_lines GROUP BY 1
"""

SCALAR_MEMBER_LINES = f"""
SELECT employer_id, centroid_id, count(*) AS n_members,
    {format_vector_sql("coords")} || ',' || string_agg({format_number_sql("rating")}, ',' ORDER BY rating) AS line
FROM {_STAFF_BANDS}
GROUP BY employer_id, centroid_id, coords
"""

VECTOR_MEMBER_LINES = f"""
SELECT employer_id, centroid_id, count(*) AS n_members,
    '"(' || {format_vector_sql("coords")} || ')",'
        || string_agg('"(' || {format_vector_sql("point")} || ')"', ',' ORDER BY point) AS line
FROM {STAFF_PERSONAS}
GROUP BY employer_id, centroid_id, coords
"""

MEMBER_PAGES = f"""
WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY centroid_id ORDER BY rating) - 1) // 500 AS page_no FROM {_STAFF_BANDS})
SELECT centroid_id, page_no, count(*) AS n_members, string_agg({format_number_sql("rating")}, ',' ORDER BY rating) AS members
FROM paged GROUP BY centroid_id, page_no
"""
