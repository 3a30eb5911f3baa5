SELECT p.var_id, p.agent_id, r.val_primary, r.actor_type, r.access
FROM (SELECT DISTINCT var_id, agent_id FROM var_agents) p
JOIN (${clean_registry}) r ON r.var_id = p.var_id
WHERE p.agent_id IN (SELECT agent_id FROM agents)
