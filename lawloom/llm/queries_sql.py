"""DuckDB reference queries for the outputs that can be expressed in SQL. Test-only and not designed to scale."""

URL_RULE_MATCHES = """
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages
),
urls AS (
    SELECT page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, part.path
    FROM parts
),
rules(suffix, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
)
SELECT page_id, host, path, arg_max(suffix || prefix, length(suffix || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

SECRET_PATTERN_COUNTS = """
WITH matches AS (
    SELECT doc_id,
        regexp_extract_all(
            whole, '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1
        ) AS assigned,
        regexp_extract_all(whole, 'AKIA[A-Z0-9]+') AS keys, regexp_extract_all(whole, '[0-9a-f]+') AS digits
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
)
SELECT doc_id, len(list_filter(assigned, lambda found: length(found) >= 6)) AS n_assign,
    len(list_filter(keys, lambda found: length(found) >= 20)) AS n_access,
    len(list_filter(digits, lambda found: length(found) >= 24)) AS n_hex
FROM matches
"""

SECRET_PATTERN_DIGESTS = """
WITH patterns(place, kind, pattern, min_length) AS (
    VALUES (1, 'assign', '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 6),
        (2, 'access', '(AKIA[A-Z0-9]+)', 20), (3, 'hex', '([0-9a-f]+)', 24)
),
split AS (
    SELECT *, regexp_split_to_array(plain, pattern) AS gaps, regexp_extract_all(plain, pattern) AS matches,
        regexp_extract_all(plain, pattern, 1) AS secrets
    FROM (SELECT DISTINCT doc_id, regexp_replace(text, '[^ -~]', '?', 'g') AS plain FROM documents), patterns
),
spans AS (
    SELECT doc_id, place, kind, length(array_to_string(gaps[:n] || matches[:n], '')) AS stop,
        stop - length(matches[n]) AS start
    FROM (SELECT *, generate_subscripts(matches, 1) AS n FROM split) WHERE length(secrets[n]) >= min_length
)
SELECT doc_id, sha256(coalesce(listed, '')) AS base_sha256
FROM documents LEFT JOIN (
    SELECT doc_id, string_agg(concat_ws(':', kind, start, stop), ',' ORDER BY start, place) AS listed
    FROM spans GROUP BY doc_id
) USING (doc_id)
"""

NEAR_COPY_CLASSES = r"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all(lower(text), '\S+') AS words FROM documents),
ngrams AS MATERIALIZED (
    SELECT doc_id, len(runs) AS size, unnest(runs) AS ngram
    FROM (
        SELECT doc_id, list_distinct(list_transform(
            range(1, greatest(len(words) - 3, 2)), lambda place: hash(words[place:place + 4])
        )) AS runs
        FROM split WHERE len(words) > 0
    )
),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM ngrams one JOIN ngrams other ON one.ngram = other.ngram AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reached(doc_id, partner) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
    min(partner) AS class_id, doc_id = min(partner) AS kept
FROM reached GROUP BY doc_id
"""
