WITH p AS (SELECT strftime(sold_at, '%Y-%m') AS month, seller_code AS seller, upper(trim(s.carrier_code)) AS carrier,
                  s.distance_km / km * fare * coalesce(s.factor, 1) AS amount
           FROM (${ticket_sectors}) x)
SELECT month, least(seller, carrier) AS carrier_a, greatest(seller, carrier) AS carrier_b, count(*)::BIGINT AS n_sectors,
       coalesce(sum(amount) FILTER (seller < carrier), 0) AS a_owes_b, coalesce(sum(amount) FILTER (seller > carrier), 0) AS b_owes_a,
       coalesce(sum(amount) FILTER (seller < carrier), 0) - coalesce(sum(amount) FILTER (seller > carrier), 0) AS net
FROM p WHERE seller <> carrier GROUP BY ALL
