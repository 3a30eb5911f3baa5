WITH c AS (${keyword_counts}),
d AS (SELECT DISTINCT lower(entry_key) AS term FROM code_lists WHERE list_name = 'keyword'),
t AS (SELECT d.term, coalesce(sum(c.n), 0) AS total FROM d LEFT JOIN c ON c.term = d.term GROUP BY d.term),
top AS (SELECT term FROM t ORDER BY total DESC, term LIMIT 15)
SELECT s.doc_id, top.term, coalesce(c.n, 0)::BIGINT AS n
FROM source_texts s CROSS JOIN top LEFT JOIN c ON c.doc_id = s.doc_id AND c.term = top.term
