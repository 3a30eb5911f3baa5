SELECT carrier_code, year, month, sum(passengers)::BIGINT AS passengers, sum(seats)::BIGINT AS seats,
       CASE WHEN sum(seats) = 0 THEN NULL ELSE sum(passengers) / sum(seats) END AS lf
FROM (${traffic_filings_clean}) t GROUP BY carrier_code, year, month
