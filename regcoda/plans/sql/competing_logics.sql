WITH j AS (${fanout_registry})
SELECT tp_code, max(tp_name) AS tp_name, count(DISTINCT var_id)::BIGINT AS n_vars,
       count(DISTINCT actor_type)::BIGINT AS n_actors,
       coalesce(string_agg(DISTINCT actor_type, '/' ORDER BY actor_type), '') AS actors,
       count(DISTINCT val_primary)::BIGINT AS n_val_types,
       coalesce(string_agg(DISTINCT val_primary, '/' ORDER BY val_primary), '') AS val_types,
       (count(DISTINCT var_id) FILTER (WHERE access = 'MNAR'))::BIGINT AS n_mnar,
       round_even(100.0 * count(DISTINCT var_id) FILTER (WHERE access = 'MNAR') / count(DISTINCT var_id), 1) AS mnar_pct,
       count(DISTINCT actor_type) > 1 AND count(DISTINCT val_primary) > 1 AS competing
FROM j GROUP BY tp_code
