WITH
-- include: trip_terms
, routes AS (
    SELECT pu_location_id AS pickup_location_key, do_location_id AS dropoff_location_key,
        count(*) AS trips, list(trip_duration_seconds ORDER BY trip_duration_seconds) AS durations
    FROM fact_trips
    GROUP BY ALL
),
typical AS (
    SELECT *, durations[(trips + 1) // 2] AS median_seconds,
        durations[(9 * trips + 9) // 10] AS p90_seconds
    FROM routes
)
SELECT * EXCLUDE (durations),
    len([d FOR d IN durations IF d > 3 * median_seconds]) AS slow_trips
FROM typical
