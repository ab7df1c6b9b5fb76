WITH
-- include: trip_terms
SELECT DISTINCT * EXCLUDE (file_month) FROM judged_rows WHERE failed_rules <> ''
