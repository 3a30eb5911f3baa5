WITH m AS (${registry_merge}),
t AS (SELECT origin, access FROM m UNION ALL SELECT 'all', access FROM m),
o AS (SELECT origin, count(*) AS tot FROM t GROUP BY origin),
s AS (SELECT * FROM (VALUES ('OBSERVED'), ('PARTIAL'), ('MNAR')) v(access)),
c AS (SELECT origin, access, count(*) AS n FROM t GROUP BY origin, access)
SELECT o.origin, s.access, coalesce(c.n, 0)::BIGINT AS n, round_even(100.0 * coalesce(c.n, 0) / o.tot, 1) AS pct
FROM o CROSS JOIN s LEFT JOIN c ON c.origin = o.origin AND c.access = s.access
