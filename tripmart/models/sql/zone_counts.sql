WITH
-- include: trip_terms
SELECT pickup_zone AS zone, taxi_type, count(*) AS trips, sum(total_amount) AS revenue
FROM fact_trips
GROUP BY ALL
