WITH o AS (
  SELECT 'a' AS region, value_region_a AS v FROM feature_register UNION ALL
  SELECT 'b', value_region_b FROM feature_register UNION ALL
  SELECT 'c', value_region_c FROM feature_register)
SELECT region, count(*)::BIGINT AS n_features,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT contains(v, 'Not available') AND NOT contains(v, 'N/A'))::BIGINT AS n_observable,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT contains(v, 'Not available') AND NOT contains(v, 'N/A')) / count(*) AS share
FROM o GROUP BY region
