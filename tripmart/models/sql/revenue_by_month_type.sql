WITH
-- include: trip_terms
SELECT revenue_year, revenue_month, taxi_type, count(*) AS trips, sum(total_amount) AS revenue
FROM fact_trips
GROUP BY ALL
