"""DuckDB SQL reference implementations of selected queries over the input tables, written for clarity, not scale."""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT DISTINCT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
    WHERE doc_id IS NOT NULL
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                                      lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), judged AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
           CASE WHEN payload_bytes >= 100 AND first_id < page_id THEN first_id END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM judged
"""

# Covers the site-rule part of ``url_verdicts``. ``verdict`` is null for URLs that fall back to the vocabulary.
SITE_RULINGS_SQL = """
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, verdict
FROM addresses a LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY rank() OVER (PARTITION BY a.host, a.path ORDER BY length(rule) DESC) = 1
"""

# Covers the base-phrase part of ``license_findings``.
BASE_PHRASE_POSITIONS_SQL = r"""
WITH phrases (phrase, label) AS (
    VALUES ('under the mit license', 'mit'), ('apache license version 2', 'apache-2'), ('cc by nc', 'cc-by-nc')
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), onward AS (
    SELECT row_no, place, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                                    lead(word, 3) OVER text, '') AS next_words
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded)
    WINDOW text AS (PARTITION BY row_no ORDER BY place)
), places AS (
    SELECT row_no, place, label FROM onward JOIN phrases ON starts_with(next_words, phrase || ' ')
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (row_no)
GROUP BY row_no, doc_id, n_words
"""
