WITH g AS (${agent_edges_current}),
pv AS (SELECT agent_id, trim(split_part(primary_valuation, '/', 1)) AS v FROM agents)
SELECT g.source_id, g.target_id, s.v AS source_val, t.v AS target_val, g.edge_type, g.risk
FROM g LEFT JOIN pv s ON s.agent_id = g.source_id LEFT JOIN pv t ON t.agent_id = g.target_id
WHERE coalesce(s.v, '') <> '' AND coalesce(t.v, '') <> '' AND s.v <> t.v
