SELECT lower(variable_name) AS name, count(*)::BIGINT AS n_vars, count(DISTINCT source_document)::BIGINT AS n_documents,
       string_agg(DISTINCT actor_type, '/' ORDER BY actor_type) AS actors, string_agg(DISTINCT val_primary, '/' ORDER BY val_primary) AS vals,
       count(*) FILTER (access = 'MNAR')::BIGINT AS n_mnar
FROM (${clean_registry}) r GROUP BY lower(variable_name)
HAVING count(DISTINCT actor_type) > 1 AND count(DISTINCT val_primary) > 1
