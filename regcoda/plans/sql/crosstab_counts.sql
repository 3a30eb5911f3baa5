WITH r AS (${clean_registry}),
p AS (SELECT actor_type AS a, access AS b FROM r WHERE actor_type IS NOT NULL AND access IS NOT NULL)
SELECT x.a AS a_value, y.b AS b_value, (SELECT count(*) FROM p WHERE p.a = x.a AND p.b = y.b)::BIGINT AS n
FROM (SELECT DISTINCT a FROM p) x, (SELECT DISTINCT b FROM p) y
