WITH s AS (${monthly_states})
SELECT 'peak' AS which, arg_max(month, (overall, -month))::INTEGER AS month, max(overall) AS overall FROM s
HAVING count(*) > 0
UNION ALL
SELECT 'low', arg_min(month, (overall, month))::INTEGER, min(overall) FROM s HAVING count(*) > 0
