SELECT * EXCLUDE (rn) FROM (SELECT flight_id, upper(trim(carrier_code)) AS carrier_code, upper(trim(origin)) AS origin,
  upper(trim(jurisdiction)) AS jurisdiction, distance_km, passengers, target_start_at, off_block_at, due_at, arrived_at,
  row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC, report_id DESC) AS rn FROM flight_reports) v WHERE rn = 1
