WITH
-- include: trip_terms
SELECT DISTINCT date_ts FROM trip_ends
