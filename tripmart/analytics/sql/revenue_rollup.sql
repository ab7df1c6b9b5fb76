WITH
-- include: trip_terms
SELECT depth,
    if(depth >= 1, taxi_type, NULL) AS taxi_type,
    if(depth >= 2, revenue_year, NULL) AS revenue_year,
    if(depth >= 3, revenue_month, NULL) AS revenue_month,
    if(depth >= 4, pickup_borough, NULL) AS pickup_borough,
    count(*) AS trips, sum(total_amount) AS revenue, count(DISTINCT pu_location_id) AS active_zones
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM fact_trips)
GROUP BY ALL
