"""DuckDB reference queries for the parts of the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
        CASE WHEN payload_bytes >= 100 AND first_id < page_id THEN first_id END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM firsts
"""

# The verdict is null when no rule matches; those URLs are classified by the model.
RULED_URLS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), rests AS (
    SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest FROM pages
), located AS (
    SELECT page_id, split_part(split_part(rest, '#', 1), '?', 1) AS place, split_part(place, '/', 1) AS raw_host,
           translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           place[length(raw_host) + 1:] AS path
    FROM rests
)
SELECT page_id, located.host, located.path,
       arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule,
       arg_max(verdict, length(rules.host || rules.path)) AS verdict
FROM located
LEFT JOIN rules ON ends_with('.' || located.host, '.' || rules.host) AND starts_with(located.path, rules.path)
GROUP BY ALL
"""
