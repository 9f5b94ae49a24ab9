-- The pairs of a document and a benchmark item of whose five-word shingles it has at least 80%.
WITH texts AS (
    SELECT 'doc' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), tokens AS (
    SELECT side, id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words FROM texts
), placed AS (
    SELECT side, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM tokens
), shingles AS (
    SELECT DISTINCT side, id, string_agg(word, ' ') OVER (
        PARTITION BY side, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE side = 'item'
)
SELECT d.id AS doc_id, i.id AS item_id, i.size AS item_shingles, count(*) AS shared_shingles,
       count(*) / i.size AS containment
FROM shingles d JOIN items i USING (shingle)
WHERE d.side = 'doc'
GROUP BY d.id, i.id, i.size
HAVING 5 * count(*) >= 4 * i.size
