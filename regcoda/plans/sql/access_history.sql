WITH v AS (SELECT var_id, loaded_at, upper(trim(data_access)) AS access,
                  row_number() OVER (PARTITION BY var_id, loaded_at ORDER BY coded_at DESC NULLS LAST, upper(trim(data_access)) DESC) AS rn
           FROM registry_vars WHERE upper(trim(data_access)) IN ('OBSERVED', 'PARTIAL', 'MNAR')),
marked AS (SELECT *, (access IS DISTINCT FROM lag(access) OVER (PARTITION BY var_id ORDER BY loaded_at))::INTEGER AS new FROM v WHERE rn = 1),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY var_id ORDER BY loaded_at) AS period FROM marked)
SELECT var_id, min(loaded_at) AS valid_from, lead(min(loaded_at)) OVER (PARTITION BY var_id ORDER BY period) AS valid_to,
       access, count(*)::BIGINT AS n_versions
FROM numbered GROUP BY var_id, period, access
