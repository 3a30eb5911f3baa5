SELECT record_id, year, month, carrier_code, origin, destination, service_class, departures, seats, passengers,
       distance_km, filed_at
FROM (
  SELECT record_id, year, month, upper(trim(carrier_code)) AS carrier_code, upper(trim(origin)) AS origin,
         upper(trim(destination)) AS destination, upper(trim(service_class)) AS service_class,
         departures, seats, passengers, distance_km, filed_at,
         row_number() OVER (PARTITION BY year, month, upper(trim(carrier_code)), upper(trim(origin)),
                            upper(trim(destination)), upper(trim(service_class))
                            ORDER BY filed_at DESC, record_id DESC) AS rn
  FROM traffic_segments
) f
WHERE rn = 1 AND month BETWEEN 1 AND 12 AND seats IS NOT NULL AND seats >= 0
  AND passengers >= 0 AND passengers <= seats
