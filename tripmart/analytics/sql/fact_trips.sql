-- The fact trips themselves, from which tests work out results that SQL can't state.
WITH
-- include: trip_terms
SELECT * FROM fact_trips
