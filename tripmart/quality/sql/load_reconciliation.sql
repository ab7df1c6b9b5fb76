WITH
-- include: trip_terms
-- include: file_outcomes
