WITH
-- include: trip_terms
SELECT taxi_type, pickup_date, place AS pickup_date_key,
    count(*) AS trips, sum(total_amount) AS revenue
FROM fact_trips
JOIN date_keys ON date_ts = pickup_date
GROUP BY ALL
