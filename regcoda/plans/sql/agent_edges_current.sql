SELECT source_id, target_id, edge_id, edge_type, valuation_payload, access, risk, recorded_at FROM (
  SELECT source_id, target_id, edge_id, edge_type, valuation_payload,
         upper(trim(data_access)) AS access,
         CASE WHEN coalesce(trim(risk_label), '') = '' THEN 'None' ELSE trim(risk_label) END AS risk,
         recorded_at,
         row_number() OVER (PARTITION BY source_id, target_id ORDER BY recorded_at DESC, edge_id DESC) AS rn
  FROM agent_edges
) e
WHERE rn = 1 AND source_id <> target_id
  AND source_id IN (SELECT agent_id FROM agents) AND target_id IN (SELECT agent_id FROM agents)
