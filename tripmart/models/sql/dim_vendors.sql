WITH
-- include: trip_terms
SELECT DISTINCT dense_rank() OVER (ORDER BY vendor_id) AS vendor_key, vendor_id,
    ['Creative Mobile Technologies, LLC', 'VeriFone Inc.'][vendor_id] AS vendor
FROM valid_trips
