"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. They are naive and do not scale."""


def _build_words_sql(table: str, key: str) -> str:
    lowered = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return rf"SELECT {key}, regexp_extract_all({lowered}, '[^\x20\x09-\x0D]+') AS words FROM {table}"


def _build_shingles_sql(table: str, key: str) -> str:
    shingles = "[array_to_string(words[place:place + 4], ' ') FOR place IN generate_series(1, greatest(len(words) - 4, 1))]"
    return f"SELECT DISTINCT {key}, unnest({shingles}) AS shingle FROM ({_build_words_sql(table, key)}) WHERE len(words) > 0"


NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
shingles AS MATERIALIZED ({_build_shingles_sql("documents", "doc_id")}),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS shared
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT common.doc_id, partner
    FROM common JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = partner
    WHERE 100 * shared >= 80 * (one.size + other.size - shared)
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT
    doc_id,
    size AS n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

BENCHMARK_LEAKS = f"""
WITH
items AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS item_shingles FROM ({_build_shingles_sql("benchmark", "item_id")})),
lists AS ({_build_words_sql("documents", "doc_id")}),
texts AS (SELECT doc_id, ' ' || array_to_string(words, ' ') || ' ' AS spaced FROM lists)
SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles, count(*) / item_shingles AS containment
FROM texts JOIN items ON contains(spaced, ' ' || shingle || ' ')
GROUP BY doc_id, item_id, item_shingles
HAVING 100 * count(*) >= 80 * item_shingles
"""

ARCHIVED_PAGES = """
WITH
payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
firsts AS (SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM payloads)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM firsts
"""
