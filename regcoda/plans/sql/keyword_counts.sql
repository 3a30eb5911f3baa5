SELECT t.doc_id, t.term, count(*)::BIGINT AS n
FROM (SELECT doc_id, unnest(regexp_extract_all(lower(coalesce(body, '')), '[\p{L}\p{N}_]+')) AS term
      FROM source_texts) t
WHERE t.term IN (SELECT DISTINCT lower(entry_key) FROM code_lists WHERE list_name = 'keyword')
GROUP BY t.doc_id, t.term
