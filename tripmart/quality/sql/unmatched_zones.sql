WITH
-- include: trip_terms
, ends AS (
    SELECT DISTINCT *, unnest([pu_location_id, do_location_id]) AS location_id FROM valid_trips
)
SELECT taxi_type, location_id,
    count(*) FILTER (pu_location_id IS NOT DISTINCT FROM location_id) AS pickups,
    count(*) FILTER (do_location_id IS NOT DISTINCT FROM location_id) AS dropoffs,
    count(*) AS trips, sum(total_amount) AS lost_revenue
FROM ends
ANTI JOIN locations ON location_key = location_id
GROUP BY ALL
