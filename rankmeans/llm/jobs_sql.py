"""DuckDB reference queries for selected corpus jobs. Input tables must be registered as views of the same name."""

_WORDS_SQL_TEMPLATE = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SUBSTRING_DEDUP_SQL = f"""
WITH lists AS (SELECT doc_id, {_WORDS_SQL_TEMPLATE.format("text")} AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM lists),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
        AS run
    FROM words
),
judged AS (SELECT *, place + 35 <= n AND count(*) OVER (PARTITION BY run) > 1 AS repeated FROM windows),
covered AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE lists AS (SELECT doc_id, {_WORDS_SQL_TEMPLATE.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM lists),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 3 FOLLOWING) AS run
    FROM words QUALIFY place = 0 OR place + 4 <= n
),
sizes AS (SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (run) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""
