WITH r AS (${clean_registry}),
explicit AS (SELECT DISTINCT v.var_id, v.agent_id FROM var_agents v JOIN agents a USING (agent_id))
SELECT r.var_id, e.agent_id, r.mas_function, 'explicit' AS how FROM r JOIN explicit e USING (var_id)
UNION ALL
SELECT r.var_id, f.agent_id, r.mas_function, CASE WHEN f.agent_id IS NULL THEN 'none' ELSE 'function' END
FROM r LEFT JOIN (SELECT trim(function) AS fn, min(agent_id) AS agent_id FROM agents GROUP BY 1) f
  ON f.fn = r.mas_function AND r.var_id NOT IN (SELECT var_id FROM var_agents)
WHERE r.var_id NOT IN (SELECT var_id FROM explicit)
