WITH
-- include: trip_terms
SELECT * FROM distinct_trips
