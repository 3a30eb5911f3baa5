WITH f AS (
  SELECT feature_id,
         coalesce(value_region_a IS NOT NULL AND NOT contains(value_region_a, 'Not available') AND NOT contains(value_region_a, 'N/A'), false) AS obs_a,
         coalesce(value_region_b IS NOT NULL AND NOT contains(value_region_b, 'Not available') AND NOT contains(value_region_b, 'N/A'), false) AS obs_b,
         coalesce(value_region_c IS NOT NULL AND NOT contains(value_region_c, 'Not available') AND NOT contains(value_region_c, 'N/A'), false) AS obs_c,
         value_region_a AS a, value_region_b AS b, value_region_c AS c
  FROM feature_register)
SELECT feature_id, obs_a, obs_b, obs_c,
       CASE WHEN obs_a THEN substr(a, 1, 80) END AS text_a, CASE WHEN obs_b THEN substr(b, 1, 80) END AS text_b,
       CASE WHEN obs_c THEN substr(c, 1, 80) END AS text_c
FROM f WHERE NOT (obs_a = obs_b AND obs_b = obs_c)
