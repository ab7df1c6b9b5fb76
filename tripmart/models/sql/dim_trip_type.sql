WITH
-- include: trip_terms
SELECT dense_rank() OVER (ORDER BY code NULLS LAST) AS trip_type_key, code AS trip_type_id,
    MAP {1: 'Street-hail', 2: 'Dispatch'}[code] AS trip_type
FROM (SELECT DISTINCT trip_type AS code FROM valid_trips)
