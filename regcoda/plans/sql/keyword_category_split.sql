WITH c AS (${keyword_counts}),
b AS (SELECT DISTINCT lower(entry_key) AS term, entry_value AS category FROM code_lists WHERE list_name = 'keyword'),
h AS (SELECT c.doc_id, b.category, sum(c.n) AS hits FROM c JOIN b ON b.term = c.term GROUP BY 1, 2)
SELECT s.doc_id, k.category, coalesce(h.hits, 0)::BIGINT AS hits
FROM source_texts s CROSS JOIN (SELECT DISTINCT category FROM b) k
LEFT JOIN h ON h.doc_id = s.doc_id AND h.category = k.category
