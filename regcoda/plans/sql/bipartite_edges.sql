WITH j AS (${fanout_registry})
SELECT actor_type, tp_code, count(DISTINCT var_id)::BIGINT AS weight,
       (count(DISTINCT var_id) FILTER (WHERE access = 'MNAR'))::BIGINT AS n_mnar,
       coalesce(string_agg(DISTINCT val_primary, '/' ORDER BY val_primary), '') AS val_types
FROM j WHERE actor_type IS NOT NULL GROUP BY actor_type, tp_code
