"""DuckDB reference SQL for the corpus query results that do not depend on a model."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = rf"""WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, n_shingles, min(one) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

# The license report columns derived from exact phrase matches.
BASE_LICENSE_PHRASES = rf"""WITH
phrases(phrase, label) AS (
    VALUES (['under', 'the', 'mit', 'license'], 'mit'), (['apache', 'license', 'version', '2'], 'apache-2'),
           (['cc', 'by', 'nc'], 'cc-by-nc')),
texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
places AS (
    SELECT doc_id, label,
           unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS place
    FROM texts JOIN phrases ON list_has_all(words, phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY ALL"""
