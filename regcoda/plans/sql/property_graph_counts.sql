WITH r AS (${clean_registry}),
g AS (${agent_edges_current}),
b AS (SELECT DISTINCT var_id, agent_id FROM var_agents
      WHERE var_id IN (SELECT var_id FROM r) AND agent_id IN (SELECT agent_id FROM agents)),
ge AS (SELECT edge_type, count(*) AS n FROM g GROUP BY edge_type),
ra AS (SELECT edge_type, count(*) AS a FROM agent_edges GROUP BY edge_type)
SELECT 'node' AS kind, 'agent' AS type, (SELECT count(*) FROM agents)::BIGINT AS n,
       (SELECT count(*) FROM agents)::BIGINT AS attempts
UNION ALL SELECT 'node', 'variable', (SELECT count(*) FROM r)::BIGINT, (SELECT count(*) FROM r)::BIGINT
UNION ALL SELECT 'edge', coalesce(ge.edge_type, ra.edge_type), coalesce(ge.n, 0)::BIGINT, coalesce(ra.a, 0)::BIGINT
          FROM ge FULL JOIN ra ON ge.edge_type = ra.edge_type
UNION ALL SELECT 'edge', 'BELONGS_TO', (SELECT count(*) FROM b)::BIGINT, (SELECT count(*) FROM var_agents)::BIGINT
