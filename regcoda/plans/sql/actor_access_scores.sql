WITH r AS (${clean_registry}),
s AS (SELECT actor, mas_function, access, CASE access WHEN 'PARTIAL' THEN 1 WHEN 'MNAR' THEN 2 ELSE 0 END AS score FROM r),
k AS (SELECT actor, mas_function, access, score, count(*) AS k FROM s GROUP BY actor, mas_function, access, score),
m AS (SELECT actor, mas_function, arg_max(access, (k, score)) AS modal_access FROM k GROUP BY actor, mas_function),
a AS (SELECT actor, mas_function, count(*)::BIGINT AS n, avg(score)::DOUBLE AS mean_score,
             avg(CASE WHEN score = 2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_2
      FROM s GROUP BY actor, mas_function)
SELECT a.actor, a.mas_function, a.n, a.mean_score, a.share_2, m.modal_access
FROM a JOIN m ON m.actor = a.actor AND m.mas_function = a.mas_function
