-- The rows of cast_failures but for `raw_value`, which each JSON parser prints in its own way.
WITH
-- include: record_terms
SELECT record_id, field_name, object_key, target
FROM readings
WHERE CASE target
    WHEN 'int' THEN as_int IS NULL
    WHEN 'bigint' THEN as_bigint IS NULL
    WHEN 'double' THEN as_double IS NULL
    WHEN 'boolean' THEN as_boolean IS NULL
    WHEN 'timestamp' THEN as_timestamp IS NULL
END
UNION ALL
SELECT record_id, 'payload', object_key, 'object' FROM records WHERE NOT is_object
