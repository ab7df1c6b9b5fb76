WITH
-- include: trip_terms
SELECT DISTINCT time_ts FROM trip_ends
