WITH
-- include: trip_terms
SELECT hour_of_day, taxi_type, count(*) AS trips, sum(total_amount) AS revenue
FROM fact_trips
GROUP BY ALL
