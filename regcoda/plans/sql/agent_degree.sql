WITH g AS (${agent_edges_current}),
n AS (SELECT count(*) AS n FROM agents),
i AS (SELECT target_id AS id, count(*) AS c FROM g GROUP BY 1),
o AS (SELECT source_id AS id, count(*) AS c FROM g GROUP BY 1)
SELECT a.agent_id, coalesce(i.c, 0)::BIGINT AS in_deg, coalesce(o.c, 0)::BIGINT AS out_deg,
       coalesce(i.c, 0) / nullif(n.n - 1, 0) AS in_c, coalesce(o.c, 0) / nullif(n.n - 1, 0) AS out_c,
       (coalesce(i.c, 0) + coalesce(o.c, 0)) / nullif(n.n - 1, 0) AS degree_c
FROM agents a CROSS JOIN n LEFT JOIN i ON i.id = a.agent_id LEFT JOIN o ON o.id = a.agent_id
