WITH RECURSIVE e AS (SELECT source_id, target_id FROM (${agent_graph_build}) g),
reach AS (
  SELECT source_id AS a, target_id AS b FROM e
  UNION
  SELECT r.a, e.target_id FROM reach r JOIN e ON r.b = e.source_id),
grouped AS (
  SELECT x.a AS agent_id, min(x.b) AS group_id
  FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a GROUP BY x.a HAVING count(*) > 1),
inside AS (
  SELECT s.group_id, count(*) AS n_edges
  FROM e JOIN grouped s ON e.source_id = s.agent_id JOIN grouped t ON e.target_id = t.agent_id AND s.group_id = t.group_id GROUP BY 1)
SELECT agent_id, group_id, count(*) OVER (PARTITION BY group_id) AS n_agents, n_edges FROM grouped JOIN inside USING (group_id)
