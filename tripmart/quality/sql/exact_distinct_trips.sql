-- The true values that approx_distinct_trips estimates.
WITH
-- include: trip_terms
, sightings AS (
    SELECT taxi_type, file_month, row(*COLUMNS(* EXCLUDE (file_month))) AS trip FROM timed_rows
)
SELECT taxi_type, file_month, count(*) AS raw_rows, count(DISTINCT trip) AS approx_trips,
    (
        SELECT count(DISTINCT trip)
        FROM sightings earlier
        WHERE earlier.taxi_type = file.taxi_type AND earlier.file_month <= file.file_month
    ) AS approx_trips_so_far
FROM sightings file
GROUP BY taxi_type, file_month
