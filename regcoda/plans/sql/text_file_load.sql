SELECT doc_id, body IS NOT NULL AS found, length(lower(coalesce(body, ''))) AS n_chars, lower(coalesce(body, '')) AS text
FROM source_texts
