WITH r AS (${clean_registry})
SELECT var_id, variable_name, source_document, mas_function, actor_type, val_primary, access, domain, loaded_at FROM r
