WITH c AS (${keyword_counts})
SELECT doc_id, rank, term, n FROM (
  SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, term))::INTEGER AS rank, term, n FROM c
) WHERE rank <= 10
