SELECT c.carrier_code, c.jurisdiction, strftime(r.due_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n_flights,
  count(*) FILTER (WHERE per_passenger > 0) AS n_paid, sum(liability)::BIGINT AS liability
FROM (${delay_compensation}) c JOIN (${latest_reports}) r USING (flight_id) GROUP BY ALL
