WITH
-- include: trip_terms
, types AS (
    SELECT DISTINCT trip_type AS code, dense_rank() OVER (ORDER BY trip_type) AS trip_type_key
    FROM valid_trips
    WHERE trip_type IS NOT NULL
)
SELECT taxi_type, pickup_month, trip_type_key,
    MAP {1: 'Street-hail', 2: 'Dispatch'}[code] AS trip_type,
    count(*) AS trips, sum(total_amount) AS revenue
FROM fact_trips
LEFT JOIN types ON code = fact_trips.trip_type
GROUP BY ALL
