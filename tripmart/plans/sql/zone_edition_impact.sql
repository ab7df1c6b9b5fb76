WITH upserted AS (
-- include: upsert_zone_lookup
),
-- include: trip_terms
, placed AS (
    SELECT *,
        pu_location_id NOT IN (SELECT location_key FROM locations)
            OR do_location_id NOT IN (SELECT location_key FROM locations) AS admitted
    FROM valid_trips
    WHERE pu_location_id IN (SELECT location_key FROM upserted)
        AND do_location_id IN (SELECT location_key FROM upserted)
)
SELECT location_key, change_type, locations.zone AS old_zone, upserted.zone AS new_zone,
    count(admitted) AS trips, count(*) FILTER (admitted) AS admitted_trips,
    coalesce(sum(total_amount) FILTER (admitted), 0) AS admitted_revenue
FROM upserted
LEFT JOIN locations USING (location_key)
LEFT JOIN placed ON location_key IN (pu_location_id, do_location_id)
WHERE change_type IN ('inserted', 'updated')
GROUP BY ALL
