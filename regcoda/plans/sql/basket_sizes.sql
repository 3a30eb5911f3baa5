WITH r AS (${clean_registry}),
p AS (SELECT DISTINCT var_id, agent_id FROM var_agents WHERE agent_id IN (SELECT agent_id FROM agents)),
b AS (SELECT p.agent_id, count(DISTINCT replace(r.actor_type, ' ', '_') || '__' || r.val_primary || '__' || r.access) AS size
      FROM p JOIN r ON r.var_id = p.var_id GROUP BY p.agent_id)
SELECT size::INTEGER AS size, count(*)::BIGINT AS n_baskets, count(*) / (SELECT count(*) FROM b) AS share
FROM b GROUP BY size
