WITH c AS (${keyword_counts}),
d AS (SELECT DISTINCT lower(entry_key) AS term FROM code_lists WHERE list_name = 'keyword'),
t AS (SELECT d.term, coalesce(sum(c.n), 0)::BIGINT AS total, count(c.doc_id)::BIGINT AS n_docs
      FROM d LEFT JOIN c ON c.term = d.term GROUP BY d.term)
SELECT term, total, n_docs, (row_number() OVER (ORDER BY total DESC, term))::INTEGER AS rank FROM t
