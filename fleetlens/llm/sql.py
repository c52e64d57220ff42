"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

JACCARD_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, if(len(words) = 0, 1, greatest(len(words) - 3, 2))),
        lambda first: array_to_string(words[first : first + 4], ' '))) AS shingles
    FROM worded),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT partner, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id,
    component_id = doc_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY 1, 2"""
