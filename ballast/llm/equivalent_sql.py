"""Brute-force DuckDB equivalents of the corpus queries. Input tables must be registered under their own names."""

INNER_PRODUCT_MATCHES = """
WITH points AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) > 0 AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), products AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.point, c.point)::BIGINT AS score
    FROM points q JOIN points c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM products
QUALIFY rank <= 5
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i : i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT s.doc_id, partner
    FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = partner
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT r.doc_id, partner FROM reachable r JOIN links l ON l.doc_id = reached
)
SELECT doc_id, n_shingles,
    (SELECT min(reached) FROM reachable r WHERE r.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
