WITH r AS (${clean_registry}),
tp AS (SELECT trim(tp_code) AS tp_code, tp_name, mas_function AS tp_function FROM transaction_points),
ex AS (SELECT DISTINCT var_id, upper(trim(tp_code)) AS tp_code FROM var_points
       WHERE upper(trim(tp_code)) IN (SELECT tp_code FROM tp) AND var_id IN (SELECT var_id FROM r)),
dom AS (SELECT DISTINCT entry_key AS domain, upper(trim(entry_value)) AS tp_code FROM code_lists
        WHERE list_name = 'domain_points'),
rest AS (SELECT var_id, domain FROM r WHERE var_id NOT IN (SELECT var_id FROM ex)),
f AS (
  SELECT var_id, tp_code, 'explicit' AS how FROM ex
  UNION ALL
  SELECT rest.var_id, dom.tp_code, 'domain' FROM rest JOIN dom ON dom.domain = rest.domain
  UNION ALL
  SELECT var_id, 'TP02', 'fallback' FROM rest WHERE domain IS NULL OR domain NOT IN (SELECT domain FROM dom)
)
SELECT f.var_id, f.tp_code, tp.tp_name, tp.tp_function, f.how FROM f LEFT JOIN tp ON tp.tp_code = f.tp_code
