WITH c AS (${keyword_counts}),
h AS (SELECT doc_id, sum(n) AS hits FROM c GROUP BY doc_id)
SELECT s.doc_id, length(coalesce(s.body, ''))::BIGINT AS total_chars, coalesce(h.hits, 0)::BIGINT AS total_hits,
       round_even(1000.0 * coalesce(h.hits, 0) / greatest(length(coalesce(s.body, '')), 1), 2) AS density
FROM source_texts s LEFT JOIN h ON h.doc_id = s.doc_id
