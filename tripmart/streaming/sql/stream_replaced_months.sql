WITH
-- include: redelivered_terms
SELECT pickup_date, count(*) AS trips, sum(total_amount) AS revenue
FROM fact_trips
WHERE taxi_type = 'green'
GROUP BY ALL
