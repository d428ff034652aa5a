"""Brute-force reference implementations in DuckDB SQL for the queries that have a single correct result."""

_COMPONENTS = """
reach(id, reached) AS (
    SELECT id, id FROM items
    UNION
    SELECT links.a, reach.reached FROM reach JOIN links ON links.b = reach.id WHERE reach.reached < links.a
),
components AS (SELECT id, min(reached) AS component_id FROM reach GROUP BY id)
"""

_FINITE_EMBEDDINGS = """
SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
"""

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
),
placed AS (SELECT id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words),
shingles AS (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle FROM placed
    WINDOW text AS (PARTITION BY id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
),
items AS (SELECT id, count(shingle) AS n FROM words LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (SELECT x.id AS a, y.id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN items x ON x.id = a JOIN items y ON y.id = b
    WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)
),
{_COMPONENTS}
SELECT id AS doc_id, n AS n_shingles, component_id FROM items JOIN components USING (id)
"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id FROM embeddings),
usable AS (SELECT * FROM ({_FINITE_EMBEDDINGS}) WHERE list_dot_product(v, v) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y
    ON x.vec_id <> y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.9
),
{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
resolved AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM resolved
"""

NEAREST_EMBEDDINGS = f"""
WITH quantized AS (SELECT vec_id, [floor(256 * x) FOR x IN v] AS v FROM ({_FINITE_EMBEDDINGS})),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM quantized q JOIN quantized c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
