SELECT ticket_id, sold_at, fare, upper(trim(seller_code)) AS seller_code, i::INTEGER AS sector_no, sectors[i] AS s,
       list_sum(list_transform(sectors, lambda x: x.distance_km)) AS km
FROM (SELECT *, unnest(range(1, len(sectors) + 1)) AS i FROM tickets
      WHERE fare IS NOT NULL
        AND len(list_filter(sectors, lambda x: x IS NULL OR x.distance_km IS NULL OR x.distance_km <= 0)) = 0) t
