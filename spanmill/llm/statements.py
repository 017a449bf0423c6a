"""DuckDB SQL equivalents of some corpus queries. The corpus tables must be registered as views."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

URL_VERDICTS_SQL = """
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""
