SELECT doc_id, i AS position, t[i] AS term, array_to_string(t[greatest(1, i - 5):i - 1], ' ') AS before,
       array_to_string(t[i + 1:i + 5], ' ') AS after
FROM (SELECT *, unnest(range(1, len(t) + 1)) AS i
      FROM (SELECT doc_id, regexp_extract_all(lower(coalesce(body, '')), '[\p{L}\p{N}_]+') AS t FROM source_texts) s) x
WHERE t[i] IN (SELECT lower(entry_key) FROM code_lists WHERE list_name = 'keyword')
