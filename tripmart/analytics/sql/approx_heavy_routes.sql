WITH
-- include: trip_terms
SELECT taxi_type, pu_location_id AS pickup_location_key, do_location_id AS dropoff_location_key,
    count(*) AS approx_trips, sum(count(*)) OVER (PARTITION BY taxi_type)::BIGINT AS feed_trips
FROM fact_trips
GROUP BY taxi_type, pu_location_id, do_location_id
QUALIFY approx_trips >= 0.002 * feed_trips
