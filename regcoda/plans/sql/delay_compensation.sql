SELECT flight_id, carrier_code, jurisdiction, delay_min, per_passenger, per_passenger * passengers AS liability
FROM (SELECT *, (CASE WHEN jurisdiction = 'EU' AND delay_min >= 180
                      THEN CASE WHEN distance_km < 1500 THEN 250 WHEN distance_km <= 3500 THEN 400 ELSE 600 END
                      WHEN jurisdiction = 'CA' AND delay_min >= 180
                      THEN CASE WHEN delay_min >= 540 THEN 1000 WHEN delay_min >= 360 THEN 700 ELSE 400 END
                      ELSE 0 END)::INTEGER AS per_passenger
      FROM (SELECT *, CASE WHEN arrived_at <= due_at THEN 0
                           ELSE floor((epoch_us(arrived_at) - epoch_us(due_at)) / 60000000)::BIGINT END AS delay_min
            FROM (${latest_reports}) r) d) c
