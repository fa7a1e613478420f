"""Reference DuckDB queries that the tests use to verify operator output."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

_LOWERCASE_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT = _LOWERCASE_TEMPLATE.format("coalesce(text, '')")
_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 13) AS width,
        unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(first, first + width)) AS word
    FROM passages JOIN windows USING (passage))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])
        AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents)
    WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM sized a JOIN sized b USING (shingle) GROUP BY 1, 2, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
reach AS (
    SELECT doc_id, doc_id AS source FROM documents
    UNION SELECT doc_id, target FROM reach JOIN links USING (source))
SELECT doc_id, n_shingles, min(source) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

_HOST = _LOWERCASE_TEMPLATE.format(
    "regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)"
)

URL_VERDICTS = f"""
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM (
    SELECT page_id, {_HOST} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
LEFT JOIN (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
) rules (domain, prefix, verdict)
    ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(rule) DESC) = 1
"""
