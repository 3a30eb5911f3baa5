SELECT carrier_code, year, sum(passengers * distance_km) AS rpk, sum(seats * distance_km) AS ask,
       CASE WHEN sum(seats * distance_km) = 0 THEN NULL ELSE sum(passengers * distance_km) / sum(seats * distance_km) END AS lf
FROM (${traffic_filings_clean}) t WHERE distance_km IS NOT NULL GROUP BY carrier_code, year
