WITH
-- include: trip_terms
SELECT revenue_year, revenue_month,
    coalesce(sum(total_amount) FILTER (taxi_type = 'yellow'), 0) AS yellow_taxi_revenue,
    coalesce(sum(total_amount) FILTER (taxi_type = 'green'), 0) AS green_taxi_revenue
FROM fact_trips
GROUP BY ALL
ORDER BY ALL
