"""DuckDB reference queries used by the tests to validate query results."""

URL_VERDICTS = r"""
WITH urls AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
)
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(verdict, CASE WHEN list_has_any(
           regexp_split_to_array(regexp_extract(host, '(.*)\..', 1), '[.-]'),
           ['ads', 'adult', 'bets', 'betting', 'casino', 'pills', 'poker', 'porn', 'spam', 'viagra', 'xxx']
       ) THEN 'block' ELSE 'allow' END) AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(domain || prefix) DESC) = 1
"""
