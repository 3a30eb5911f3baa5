SELECT var_id, variable_name, source_document, mas_function, actor, actor_type, val_primary, access, domain, loaded_at
FROM (
  SELECT var_id,
         trim(regexp_replace(variable_name, '\s+', ' ', 'g')) AS variable_name,
         trim(source_document) AS source_document,
         trim(mas_function) AS mas_function,
         trim(actor) AS actor,
         trim(actor_type) AS actor_type,
         CASE WHEN coalesce(trim(split_part(valuation_type, '/', 1)), '') = '' THEN 'Unknown'
              ELSE upper(substr(trim(split_part(valuation_type, '/', 1)), 1, 1))
                   || lower(substr(trim(split_part(valuation_type, '/', 1)), 2)) END AS val_primary,
         upper(trim(data_access)) AS access,
         trim(domain) AS domain,
         loaded_at,
         row_number() OVER (PARTITION BY var_id ORDER BY loaded_at DESC, coded_at DESC NULLS LAST,
           upper(trim(data_access)) DESC NULLS LAST, variable_name DESC NULLS LAST, source_document DESC NULLS LAST,
           mas_function DESC NULLS LAST, actor DESC NULLS LAST, actor_type DESC NULLS LAST,
           valuation_type DESC NULLS LAST, data_access DESC NULLS LAST, domain DESC NULLS LAST) AS rn
  FROM registry_vars
) v
WHERE rn = 1 AND access IN ('OBSERVED', 'PARTIAL', 'MNAR')
