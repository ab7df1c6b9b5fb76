-- The count can only peak at a pick-up or at the first instant of an hour, so those are probed.
WITH
-- include: trip_terms
, events AS (
    SELECT taxi_type, unnest([pu_timestamp, do_timestamp, date_trunc('hour', pu_timestamp)]) AS instant,
        unnest([1, -1, 0]) AS change
    FROM fact_trips
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY taxi_type ORDER BY instant) AS under_way FROM events
)
SELECT taxi_type, date_trunc('hour', instant) AS hour_start,
    count(*) FILTER (change = 1) AS pickups, max(under_way)::BIGINT AS peak_in_progress
FROM levels
GROUP BY ALL
HAVING pickups > 0
