"""Brute-force DuckDB reference queries that define the expected output of three corpus jobs."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.weights, v.weights)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

CONTAINED_ITEMS = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT kind, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), places AS (
    SELECT kind, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
), shingles AS (
    SELECT DISTINCT kind, id,
        concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w)
            AS shingle
    FROM places
    WINDOW w AS (PARTITION BY kind, id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles FROM shingles WHERE kind = 'item'
)
SELECT id AS doc_id, item_id, count(*) AS n_shared, n_shingles, count(*) / n_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE kind = 'document'
GROUP BY id, item_id, n_shingles
HAVING 5 * count(*) >= 4 * n_shingles
"""

SIMILAR_DOCUMENT_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM places
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT src, dst
    FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * n_shared >= 90 * (a.n_shingles + b.n_shingles - n_shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE src = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
