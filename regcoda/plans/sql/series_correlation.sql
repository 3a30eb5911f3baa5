WITH s AS (${monthly_states})
SELECT count(*)::BIGINT AS n_months,
       CASE WHEN count(*) >= 2 AND var_pop(pax_a) > 0 AND var_pop(pax_b) > 0 THEN corr(pax_a, pax_b) END AS r_pax,
       CASE WHEN count(lf_a + lf_b) >= 2 AND var_pop(CASE WHEN lf_b IS NOT NULL THEN lf_a END) > 0
                 AND var_pop(CASE WHEN lf_a IS NOT NULL THEN lf_b END) > 0 THEN corr(lf_a, lf_b) END AS r_lf
FROM s
