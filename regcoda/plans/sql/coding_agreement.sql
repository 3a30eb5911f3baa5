WITH v AS (SELECT var_id, trim(coding_source) AS source, upper(trim(data_access)) AS access,
                  row_number() OVER (PARTITION BY var_id, trim(coding_source)
                    ORDER BY loaded_at DESC, coded_at DESC NULLS LAST, upper(trim(data_access)) DESC NULLS LAST) AS rn
           FROM registry_vars),
c AS (SELECT * FROM v WHERE rn = 1 AND access IN ('OBSERVED', 'PARTIAL', 'MNAR')),
p AS (SELECT a.source AS source_a, b.source AS source_b, a.access AS x, b.access AS y
      FROM c a JOIN c b ON a.var_id = b.var_id AND a.source < b.source),
s AS (SELECT source_a, source_b, count(*)::BIGINT AS n, avg((x = y)::INTEGER) AS agree,
             avg((x = 'OBSERVED')::INTEGER) * avg((y = 'OBSERVED')::INTEGER) + avg((x = 'PARTIAL')::INTEGER) * avg((y = 'PARTIAL')::INTEGER)
             + avg((x = 'MNAR')::INTEGER) * avg((y = 'MNAR')::INTEGER) AS e
      FROM p GROUP BY source_a, source_b)
SELECT source_a, source_b, n, agree, CASE WHEN e < 1 THEN (agree - e) / (1 - e) END AS kappa FROM s
