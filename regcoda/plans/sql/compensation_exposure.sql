SELECT carrier_code, year, month, sum(passengers) * 0.05::DOUBLE AS pax_at_risk,
       sum(passengers) * 0.05::DOUBLE * 400 / 1e6 AS exposure_low_m, sum(passengers) * 0.05::DOUBLE * 1000 / 1e6 AS exposure_high_m
FROM (${traffic_filings_clean}) t GROUP BY carrier_code, year, month
