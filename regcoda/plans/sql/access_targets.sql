WITH r AS (${clean_registry})
SELECT var_id,
       (CASE WHEN access IN ('MNAR', 'PARTIAL') THEN 1 ELSE 0 END)::INTEGER AS y_binary,
       (CASE access WHEN 'PARTIAL' THEN 1 WHEN 'MNAR' THEN 2 ELSE 0 END)::INTEGER AS y_three,
       (CASE access WHEN 'PARTIAL' THEN 1 WHEN 'MNAR' THEN 2 ELSE 0 END)::INTEGER AS stress_access,
       (CASE WHEN access = 'MNAR' THEN 1 ELSE 0 END)::INTEGER AS mnar_only
FROM r
