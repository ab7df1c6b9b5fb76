WITH
-- include: trip_terms
SELECT * FROM valid_trips
