WITH m AS (
  SELECT carrier_code, year, month, sum(passengers) AS p, sum(seats) AS s,
         CASE WHEN sum(seats) = 0 THEN NULL ELSE sum(passengers) / sum(seats) END AS lf
  FROM (${traffic_filings_clean}) t GROUP BY 1, 2, 3)
SELECT carrier_code, year, count(*)::BIGINT AS n_months, sum(p)::BIGINT AS passengers, sum(s)::BIGINT AS seats,
       CASE WHEN sum(s) = 0 THEN NULL ELSE sum(p) / sum(s) END AS lf, stddev_samp(lf) AS lf_std
FROM m GROUP BY carrier_code, year
