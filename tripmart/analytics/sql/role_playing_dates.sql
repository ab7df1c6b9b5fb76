WITH
-- include: trip_terms
SELECT pickup_date, dropoff.date_ts AS dropoff_date,
    pickup.place AS pickup_date_key, dropoff.place AS dropoff_date_key,
    (dropoff.date_ts - pickup_date)::INT AS nights, count(*) AS trips, sum(total_amount) AS revenue
FROM fact_trips
JOIN date_keys pickup ON pickup.date_ts = pickup_date
JOIN date_keys dropoff ON dropoff.date_ts = do_timestamp::DATE
GROUP BY ALL
