WITH t AS (SELECT upper(trim(origin)) AS origin, upper(trim(destination)) AS destination, fare FROM tickets WHERE fare >= 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY origin, destination ORDER BY fare) AS i FROM t)
SELECT origin, destination, count(*)::BIGINT AS n_tickets, avg(fare) AS mean_fare,
       CASE WHEN sum(fare) > 0 THEN 2.0::DOUBLE * sum(i * fare) / (count(*) * sum(fare)) - (count(*) + 1.0::DOUBLE) / count(*) END AS gini
FROM ranked GROUP BY origin, destination
