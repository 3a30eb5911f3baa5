WITH e AS (${enriched_stress}),
t AS (SELECT *, row_number() OVER (ORDER BY l2 DESC, l1 DESC, source_id, target_id) AS rk FROM e)
SELECT rk::INTEGER AS rank, t.source_id, t.target_id, a.agent_name AS source_name, b.agent_name AS target_name,
       a.function AS source_function, t.l1, t.l2, t.features
FROM t LEFT JOIN agents a ON a.agent_id = t.source_id LEFT JOIN agents b ON b.agent_id = t.target_id
WHERE rk <= 10
