WITH target AS (
-- include: dim_location
),
lines AS (
-- include: load_zone_lookup
),
edition AS (
    SELECT locationid AS location_key, borough, zone, service_zone
    FROM lines
    WHERE status = 'loaded'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY locationid)
)
SELECT *, 'kept' AS change_type FROM target ANTI JOIN edition USING (location_key)
UNION ALL
SELECT *, 'inserted' FROM edition ANTI JOIN target USING (location_key)
UNION ALL
SELECT *, 'unchanged' FROM (FROM edition INTERSECT FROM target)
UNION ALL
SELECT *, 'updated' FROM (FROM edition EXCEPT FROM target) SEMI JOIN target USING (location_key)
