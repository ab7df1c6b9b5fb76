WITH
-- include: trip_terms
SELECT taxi_type, strftime(pu_timestamp, '%a') AS day_of_week,
    periods[1 + hour(pu_timestamp) // 6] AS pickup_time_of_day,
    periods[1 + hour(do_timestamp) // 6] AS dropoff_time_of_day,
    count(*) AS trips, avg(trip_duration_seconds) AS avg_duration_seconds
FROM (SELECT *, ['night', 'morning', 'afternoon', 'evening'] AS periods FROM fact_trips)
GROUP BY ALL
