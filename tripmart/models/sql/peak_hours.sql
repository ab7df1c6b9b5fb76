WITH
-- include: trip_terms
SELECT hour_of_day,
    count(*) FILTER (taxi_type = 'yellow') AS yellow_taxi_trips,
    count(*) FILTER (taxi_type = 'green') AS green_taxi_trips
FROM fact_trips
GROUP BY ALL
ORDER BY ALL
