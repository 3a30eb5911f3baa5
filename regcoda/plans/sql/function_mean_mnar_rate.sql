WITH p AS (${node_profile})
SELECT function, count(*)::BIGINT AS n_agents, avg(mnar_rate_pct) AS mean_rate, max(mnar_rate_pct) AS max_rate,
       arg_max(agent_id, (mnar_rate_pct, -agent_id)) AS top_agent
FROM p GROUP BY function
