WITH b AS (${bipartite_edges}),
g AS (${agent_edges_current}),
nb AS (SELECT (SELECT count(DISTINCT actor_type) FROM b) + (SELECT count(DISTINCT tp_code) FROM b) AS n,
              (SELECT count(*) FROM b) AS e),
na AS (SELECT (SELECT count(*) FROM agents) AS n, (SELECT count(*) FROM g) AS e)
SELECT 'bipartite' AS graph, n::BIGINT AS n_nodes, e::BIGINT AS n_edges,
       CASE WHEN n >= 2 THEN 2.0 * e / (n * (n - 1.0)) END AS density FROM nb
UNION ALL
SELECT 'agents', n::BIGINT, e::BIGINT, CASE WHEN n >= 2 THEN e / (n * (n - 1.0)) END FROM na
