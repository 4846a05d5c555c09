"""DuckDB SQL fragments shared by the other ``*_sql`` modules. They favour readability over performance."""

from __future__ import annotations

DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

FIELDS = "CASE WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END"
MEASURE_LIST = "[morale, rating, projects, workload, tenure]::DOUBLE[]"


def parse_number_sql(field: str, dtype: str = "DOUBLE") -> str:
    """Return SQL that parses a field as a finite number, or null if it is invalid."""
    cast_expr = f"TRY_CAST(trim({field}) AS {dtype})"
    return f"CASE WHEN regexp_full_match({field}, '{DECIMAL_PATTERN}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def numbers(dtype: str = "DOUBLE") -> str:
    """Return SQL that parses each field of ``line`` as a finite number, or null if it is invalid."""
    return f"list_transform({FIELDS}, lambda field: {parse_number_sql('field', dtype)})"


def is_point(vector: str, n_dims: int) -> str:
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return f"coalesce(len({vector}) = {n_dims} AND {finite_count} = {n_dims}, false)"


def euclidean(left: str, right: str, n_dims: int = 5) -> str:
    diffs = (f"({left}[{dim}] - {right}[{dim}])" for dim in range(1, n_dims + 1))
    return f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diffs)})"


def nearest(
    points: str, id_col: str, set_name: str = "personas", distance: str | None = None
) -> str:
    """Return a subquery that adds the nearest centroid's ``centroid_id``, ``coords`` and ``distance`` to each point."""
    distance = distance or euclidean("point", "centroid_sets.coords")
    return f"""(
        SELECT p.*, centroid_id, coords, {distance} AS distance
        FROM {points} p JOIN centroid_sets ON set_name = '{set_name}'
        QUALIFY row_number() OVER (PARTITION BY {id_col} ORDER BY {distance}, centroid_id DESC) = 1)"""


def format_number_sql(value: str) -> str:
    """Return SQL that formats a double to match the cluster text formats."""
    candidates = (f"printf('%.{decimals}E', {value})" for decimals in (14, 15, 16))
    round_trip_cases = " ".join(
        f"WHEN {candidate}::DOUBLE = {value} THEN {candidate}"
        for candidate in candidates
    )
    scientific_expr = rf"regexp_replace(CASE {round_trip_cases} END, '(\.\d+?)0*E\+?(-?)0*(\d)', '\1E\2\3')"
    use_fixed_notation = f"{value} = 0 OR (abs({value}) >= 1e-3 AND abs({value}) < 1e7)"
    return f"CASE WHEN {use_fixed_notation} THEN {value}::VARCHAR ELSE {scientific_expr} END"


def format_vector_sql(vector: str) -> str:
    """Return SQL that formats a vector as a comma-separated string."""
    return f"array_to_string(list_transform({vector}, lambda x: {format_number_sql('x')}), ',')"


def utc_period_start(period: str, timestamp_col: str) -> str:
    return f"date_trunc('{period}', make_timestamp(epoch_us({timestamp_col})))::DATE"


STAFF_POINTS = (
    f"(SELECT *, {MEASURE_LIST} AS point FROM staff WHERE {is_point(MEASURE_LIST, 5)})"
)
SKILL_POINTS = f"(SELECT employee_id, skills AS point FROM skill_vectors WHERE {is_point('skills', 32)})"
REVIEWS = f"(SELECT DISTINCT *, {MEASURE_LIST} AS point, {is_point(MEASURE_LIST, 5)} AS complete FROM reviews)"
REVIEW_POINTS = f"(SELECT * FROM {REVIEWS} WHERE complete AND NOT erased)"

LATEST_REVIEWS = f"""(
    SELECT * FROM {REVIEWS} WHERE reviewed_at IS NOT NULL AND (erased OR complete)
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY reviewed_at DESC, review_id DESC) = 1)"""

STAFF_PERSONAS = nearest(STAFF_POINTS, "employee_id")
REVIEW_PERSONAS = nearest(REVIEW_POINTS, "review_id")
SKILL_CODES = nearest(
    SKILL_POINTS, "employee_id", "skill_codebook", euclidean("point", "coords", 32)
)

EXPORT_RATINGS = f"(SELECT * FROM (SELECT *, {numbers('FLOAT')}[2] AS rating FROM export_lines) WHERE rating NOT NULL)"
EXPORT_BANDS = nearest(
    EXPORT_RATINGS, "line_id", "rating_bands", "abs(rating - coords[1]::FLOAT)"
)
