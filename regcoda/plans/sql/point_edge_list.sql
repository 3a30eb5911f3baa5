WITH j AS (${fanout_registry})
SELECT tp_code, max(tp_name) AS tp_name, actor_type, val_primary, access, count(DISTINCT var_id)::BIGINT AS n_variables,
       string_agg(DISTINCT variable_name, '; ' ORDER BY variable_name) AS variables
FROM j GROUP BY tp_code, actor_type, val_primary, access
