SELECT ticket_id, sector_no, seller_code, upper(trim(s.carrier_code)) AS carrier_code, s.distance_km / km AS share,
       s.distance_km / km * fare * coalesce(s.factor, 1) AS amount
FROM (${ticket_sectors}) x
