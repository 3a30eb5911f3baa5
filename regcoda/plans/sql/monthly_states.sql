WITH t AS (${traffic_filings_clean}),
m AS (SELECT carrier_code, year, month, sum(passengers) AS p,
             CASE WHEN sum(seats) = 0 THEN NULL ELSE sum(passengers) / sum(seats) END AS lf
      FROM t GROUP BY carrier_code, year, month),
top AS (SELECT carrier_code, row_number() OVER (ORDER BY sum(passengers) DESC, carrier_code) AS k
        FROM t WHERE year = 2023 GROUP BY carrier_code),
a AS (SELECT month, lf AS lf_a, p AS pax_a FROM m
      WHERE year = 2023 AND month BETWEEN 1 AND 11 AND carrier_code = (SELECT carrier_code FROM top WHERE k = 1)),
b AS (SELECT month, lf AS lf_b, p AS pax_b FROM m
      WHERE year = 2023 AND month BETWEEN 1 AND 11 AND carrier_code = (SELECT carrier_code FROM top WHERE k = 2)),
x AS (SELECT a.month, lf_a, lf_b, pax_a, pax_b,
             sqrt(pax_a::DOUBLE * pax_b::DOUBLE) / max(sqrt(pax_a::DOUBLE * pax_b::DOUBLE)) OVER () AS intensity
      FROM a JOIN b ON a.month = b.month),
y AS (SELECT month, lf_a, lf_b, pax_a::BIGINT AS pax_a, pax_b::BIGINT AS pax_b,
             (CASE WHEN lf_a > 0.85 AND lf_b > 0.85 THEN 3 WHEN lf_a > 0.85 OR lf_b > 0.85 THEN 2 ELSE 1 END)::INTEGER
               AS revenue_score,
             CASE WHEN (CASE WHEN lf_b < 0.85 THEN 400 ELSE 600 END) >= (CASE WHEN lf_a < 0.85 THEN 400 ELSE 700 END)
                  THEN 'first' ELSE 'second' END AS disruption_state,
             2 AS disruption_score,
             intensity,
             (CASE WHEN intensity > 0.7 THEN 3 WHEN intensity > 0.4 THEN 2 ELSE 1 END)::INTEGER AS interline_score,
             (CASE WHEN lf_a > 0.70 AND lf_b > 0.75 THEN 3 ELSE 1 END)::INTEGER AS payment_score,
             (CASE WHEN pax_a + pax_b > 200000 THEN 3 WHEN pax_a + pax_b > 100000 THEN 2 ELSE 1 END)::INTEGER
               AS workforce_score
      FROM x)
SELECT month, lf_a, lf_b, pax_a, pax_b, revenue_score, disruption_state, disruption_score::INTEGER AS disruption_score,
       intensity, interline_score, payment_score, workforce_score,
       (revenue_score + disruption_score + interline_score + payment_score + workforce_score) / 5.0 AS overall
FROM y
