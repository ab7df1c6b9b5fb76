-- The reports of a first build, with the upserted dimension in the place of the lookup.
WITH upserted AS (
-- include: upsert_zone_lookup
)
FROM (
    WITH taxi_zone_lookup AS (SELECT * RENAME (location_key AS locationid) FROM upserted)
    FROM (
-- include: build_reports
    )
)
