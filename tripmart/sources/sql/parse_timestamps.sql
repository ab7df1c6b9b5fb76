SELECT raw_text,
-- include: timestamp_reading
    AS parsed,
    count(*) AS occurrences
FROM (SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS raw_text FROM yellow_archive)
WHERE raw_text IS NOT NULL
GROUP BY raw_text
