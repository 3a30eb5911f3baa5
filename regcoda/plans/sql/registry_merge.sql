WITH r AS (${clean_registry}),
e AS (${entity_coding})
SELECT variable_name, mas_function, actor_type, val_primary, access, 1::BIGINT AS n_elements, 'registry' AS origin FROM r
UNION ALL
SELECT variable_name, mas_function, actor_type,
       CASE WHEN coalesce(trim(split_part(valuation_type, '/', 1)), '') = '' THEN 'Unknown'
            ELSE upper(substr(trim(split_part(valuation_type, '/', 1)), 1, 1))
                 || lower(substr(trim(split_part(valuation_type, '/', 1)), 2)) END,
       access, n_elements, 'coded'
FROM e WHERE variable_name NOT IN (SELECT variable_name FROM r)
