WITH r AS (${clean_registry}),
f AS (${point_fanout}),
tp AS (SELECT trim(tp_code) AS tp_code FROM transaction_points),
vp AS (SELECT var_id, upper(trim(tp_code)) AS tp_code FROM var_points),
m AS (SELECT
  (SELECT count(*) FROM r)::DOUBLE AS nv,
  (SELECT count(DISTINCT var_id) FROM vp
    WHERE tp_code IN (SELECT tp_code FROM tp) AND var_id IN (SELECT var_id FROM r))::DOUBLE AS nm,
  (SELECT count(*) FROM f)::DOUBLE AS nr,
  (SELECT count(DISTINCT var_id) FROM vp WHERE var_id NOT IN (SELECT var_id FROM r))::DOUBLE AS orphan,
  (SELECT count(*) FROM vp WHERE tp_code IS NULL OR tp_code NOT IN (SELECT tp_code FROM tp))::DOUBLE AS unknown)
SELECT 'n_variables' AS measure, nv AS value FROM m
UNION ALL SELECT 'n_mapped', nm FROM m
UNION ALL SELECT 'n_unmapped', nv - nm FROM m
UNION ALL SELECT 'coverage_pct', CASE WHEN nv > 0 THEN 100.0 * nm / nv END FROM m
UNION ALL SELECT 'rows_per_variable', CASE WHEN nv > 0 THEN nr / nv END FROM m
UNION ALL SELECT 'orphan_links', orphan FROM m
UNION ALL SELECT 'unknown_codes', unknown FROM m
