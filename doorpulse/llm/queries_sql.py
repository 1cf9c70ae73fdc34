"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

LANGUAGE_MODEL_SCORES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '\p{Sc}|[\p{L}\p{M}\p{N}]+') AS words FROM documents
), single AS (
    SELECT doc_id, unnest(words) AS c, unnest(range(len(words))) AS place FROM texts
), grams AS (
    SELECT doc_id, place, lag(c, 2) OVER w AS a, lag(c) OVER w AS b, c
    FROM single WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
        count(*) OVER (PARTITION BY c) - count(*) OVER (PARTITION BY c, doc_id) AS n1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc_id) AS n2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc_id) AS n3
    FROM grams
), scored AS (
    SELECT doc_id, n1 = 0 AS is_unknown,
        least(place + 1, 3) - CASE WHEN n3 > 0 THEN 3 WHEN n2 > 0 THEN 2 WHEN n1 > 0 THEN 1 ELSE 0 END AS backoffs,
        CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER w WHEN n2 > 0 THEN n2 / lag(n1) OVER w WHEN n1 > 0 THEN n1 / n0
            ELSE 1 / (n0 + 1) END AS frequency
    FROM counted WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), summed AS (
    SELECT doc_id, count(frequency) AS n_words, count(*) FILTER (is_unknown) AS n_unknown,
        coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
        coalesce(sum(log10(frequency) + backoffs * log10(0.4::DOUBLE)), 0) AS log10_score
    FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
)
SELECT *, pow(10, -log10_score / nullif(n_words, 0)) AS perplexity FROM summed
"""

EMBEDDING_NEIGHBOURS = """
WITH parts AS (
    SELECT vec_id, len(embedding) AS width, unnest(range(len(embedding))) AS axis, unnest(embedding)::DOUBLE AS x
    FROM embeddings
), usable AS (
    SELECT * FROM parts WHERE vec_id IN (
        SELECT vec_id FROM parts GROUP BY vec_id HAVING bool_and(coalesce(isfinite(x), false)) AND bool_or(x <> 0)
    )
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, sqrt(sum((q.x - c.x) * (q.x - c.x))) AS score
    FROM usable q JOIN usable c ON q.width = c.width AND q.axis = c.axis
    WHERE q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id GROUP BY q.vec_id, c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank, vec_id, score
FROM pairs QUALIFY rank <= 10
"""

URL_VERDICTS = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id, row_number() OVER () AS page_no,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY length(rule_host || rule_path) DESC) = 1
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_copy
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN payload_bytes >= 1000 AND page_id < last_copy THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN payload_bytes >= 1000 AND page_id < last_copy THEN last_copy END AS refers_to
FROM payloads
"""
