WITH av AS (${agent_variables}),
c AS (SELECT agent_id, count(*) AS n, count(*) FILTER (WHERE access = 'MNAR') AS m FROM av GROUP BY agent_id)
SELECT a.agent_id, coalesce(c.n, 0)::BIGINT AS n_vars, coalesce(c.m, 0)::BIGINT AS n_mnar,
       coalesce(round_even(100.0 * c.m / c.n, 1), 0.0) AS mnar_rate
FROM agents a LEFT JOIN c ON c.agent_id = a.agent_id
