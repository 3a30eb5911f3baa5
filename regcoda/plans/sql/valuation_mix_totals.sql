WITH av AS (${agent_variables})
SELECT val_primary AS label, count(*)::BIGINT AS total, count(DISTINCT agent_id)::BIGINT AS n_agents
FROM av WHERE val_primary IS NOT NULL GROUP BY val_primary
