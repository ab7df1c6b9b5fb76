SELECT zone, taxi_type, trips AS total_trips
FROM (
-- include: zone_counts
)
WHERE taxi_type = 'green'
ORDER BY trips DESC, zone NULLS LAST
LIMIT 10
