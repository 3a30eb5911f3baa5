WITH d AS (
  SELECT c.carrier_code, c.jurisdiction, c.delay_min, r.distance_km, r.passengers
  FROM (${delay_compensation}) c JOIN (${latest_reports}) r USING (flight_id)),
ruled AS (
  SELECT *, CASE WHEN delay_min >= 180 THEN CASE WHEN distance_km < 1500 THEN 250 WHEN distance_km <= 3500 THEN 400 ELSE 600 END ELSE 0 END AS eu,
    CASE WHEN delay_min >= 540 THEN 1000 WHEN delay_min >= 360 THEN 700 WHEN delay_min >= 180 THEN 400 ELSE 0 END AS ca
  FROM d),
each AS (
  SELECT carrier_code, jurisdiction, passengers, unnest(['EU', 'CA', 'US']) AS rulebook, unnest([eu, ca, 0]) AS owed FROM ruled)
SELECT carrier_code, jurisdiction, rulebook, count(*) AS n_flights, count(*) FILTER (WHERE owed > 0) AS n_paid,
  sum(owed * passengers)::BIGINT AS liability
FROM each GROUP BY ALL
