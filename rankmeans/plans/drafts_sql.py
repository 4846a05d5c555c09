"""DuckDB reference queries for the jobs in :mod:`rankmeans.plans.drafts`."""

from rankmeans.plans.shared_sql import euclidean, parse_number_sql, numbers

_TUPLE_PATTERN = r'"\([^,()" ]+(,[^,()" ]+){4}\)"'

_SCALAR_CLUSTERS = f"""
clusters AS (
    SELECT line_id, grouping_id, revision, items[1] AS centroid, items[2:] AS members
    FROM (SELECT *, {numbers("FLOAT")} AS items FROM scalar_groupings)
    WHERE len(items) > 0 AND list_count(items) = len(items))"""

_VECTOR_CLUSTERS = rf"""
parsed AS (
    SELECT *, list_transform(regexp_extract_all(line, '\(([^)]*)\)', 1),
        lambda item: list_transform(string_split(item, ','), lambda field: {parse_number_sql("field")})) AS items
    FROM vector_groupings WHERE regexp_full_match(line, '{_TUPLE_PATTERN}(,{_TUPLE_PATTERN})*')),
clusters AS (
    SELECT line_id, grouping_id, revision, items[1] AS centroid, items[2:] AS members
    FROM parsed WHERE list_count(flatten(items)) = 5 * len(items))"""

_MEMBERS = """
members AS (
    SELECT * EXCLUDE (members), (generate_subscripts(members, 1) - 1)::INT AS member_no, unnest(members) AS member
    FROM clusters)"""

_MATCHES = """
sizes AS (SELECT grouping_id, revision, count(*) AS n FROM clusters GROUP BY ALL),
partners AS (
    SELECT old.grouping_id, old.revision::BIGINT + 1 AS revision, old.line_id, count(new.line_id) AS n_partners
    FROM clusters old LEFT JOIN clusters new
        ON new.grouping_id = old.grouping_id AND new.revision = old.revision::BIGINT + 1 AND new.centroid = old.centroid
    GROUP BY ALL)
SELECT grouping_id, revision::INT AS revision, count(*) AS n_old, n AS n_new, sum(n_partners)::BIGINT AS n_pairs,
    count(*) FILTER (n_partners = 0) AS n_lost, n_pairs = n_old AS converged
FROM partners JOIN sizes USING (grouping_id, revision) GROUP BY grouping_id, revision, n"""


def _reassignment_cte(distance_expr: str) -> str:
    return f"""
reassigned AS (
    SELECT c.line_id, grouping_id, revision, c.centroid, member, m.line_id <> c.line_id AS moved
    FROM members m JOIN (SELECT * EXCLUDE (members) FROM clusters) c USING (grouping_id, revision)
    QUALIFY row_number() OVER (PARTITION BY m.line_id, member_no ORDER BY {distance_expr}, c.line_id DESC) = 1)"""


SCALAR_MEMBERS = f"""
WITH {_SCALAR_CLUSTERS}, {_MEMBERS}
SELECT line_id, member_no, grouping_id, revision, centroid, member FROM members
"""

VECTOR_MEMBERS = f"""
WITH {_VECTOR_CLUSTERS}, {_MEMBERS}
SELECT line_id, member_no, member[1] AS morale, member[2] AS rating, member[3] AS projects, member[4] AS workload,
    member[5] AS tenure, {euclidean("member", "centroid")} AS distance
FROM members
"""

VECTOR_CENTROIDS = f"""
WITH {_VECTOR_CLUSTERS}
SELECT line_id, unnest(range(5))::INT AS dim, grouping_id, revision, unnest(centroid) AS centroid,
    len(members) AS n_members
FROM clusters
"""

REFINED_SCALAR_DRAFTS = f"""
WITH {_SCALAR_CLUSTERS}, {_MEMBERS}, {_reassignment_cte("abs(member - c.centroid)")}
SELECT line_id, grouping_id, revision, centroid AS old_centroid, avg(member::DOUBLE)::FLOAT AS new_centroid,
    count(*) AS n_members, count(*) FILTER (moved) AS n_moved
FROM reassigned GROUP BY ALL
"""

REFINED_VECTOR_DRAFTS = f"""
WITH {_VECTOR_CLUSTERS}, {_MEMBERS}, {_reassignment_cte(euclidean("member", "c.centroid"))}
SELECT line_id, dim::INT AS dim, grouping_id, revision, centroid[dim + 1] AS old_centroid,
    avg(member[dim + 1]) AS new_centroid, count(*) AS n_members, count(*) FILTER (moved) AS n_moved
FROM (SELECT *, unnest(range(5)) AS dim FROM reassigned) GROUP BY ALL
"""

SCALAR_REVISION_MATCHES = f"WITH {_SCALAR_CLUSTERS}, {_MATCHES}"

VECTOR_REVISION_MATCHES = f"WITH {_VECTOR_CLUSTERS}, {_MATCHES}"
