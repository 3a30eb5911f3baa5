WITH r AS (${clean_registry})
SELECT actor_type, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE access = 'OBSERVED')::BIGINT AS n_observed,
       count(*) FILTER (WHERE access = 'PARTIAL')::BIGINT AS n_partial,
       count(*) FILTER (WHERE access = 'MNAR')::BIGINT AS n_mnar,
       round_even(100.0 * count(*) FILTER (WHERE access = 'MNAR') / count(*), 1) AS mnar_pct
FROM r WHERE mas_function IN ('Settlement', 'Recovery') GROUP BY actor_type
