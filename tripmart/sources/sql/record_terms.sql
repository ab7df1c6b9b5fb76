-- Fragment: JSON records, their declared fields, and each top-level value read as every type.
records AS (
    SELECT *, if(object_key LIKE 'raw/yellow%', 'yellow', 'green') AS taxi_type,
        -- DuckDB also takes trailing commas, NaN and Infinity, which JSON doesn't.
        regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g') AS outside_strings,
        CASE WHEN json_valid(payload) AND NOT regexp_matches(outside_strings, '(?i),\s*[]}]|nan|inf')
            THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
    FROM landed_records
),
field_groups (feeds, target, names) AS (
    VALUES
    (['yellow', 'green'], 'int', ['VendorID', 'passenger_count', 'RatecodeID', 'payment_type']),
    (['yellow', 'green'], 'bigint', ['PULocationID', 'DOLocationID']),
    (['yellow', 'green'], 'boolean', ['store_and_fwd_flag']),
    (['yellow', 'green'], 'double', ['trip_distance', 'fare_amount', 'extra', 'mta_tax',
        'improvement_surcharge', 'tip_amount', 'tolls_amount', 'total_amount']),
    (['yellow'], 'timestamp', ['tpep_pickup_datetime', 'tpep_dropoff_datetime']),
    (['yellow'], 'double', ['congestion_surcharge', 'airport_fee']),
    (['green'], 'timestamp', ['lpep_pickup_datetime', 'lpep_dropoff_datetime']),
    (['green'], 'int', ['trip_type'])
),
declared AS (
    SELECT taxi_type, target, unnest(names) AS field_name
    FROM (SELECT unnest(feeds) AS taxi_type, target, names FROM field_groups)
),
entries AS (
    SELECT record_id, object_key, taxi_type, unnest(json_keys(document)) AS field_name,
        unnest(json_type(document, '$.*')) AS kind,
        unnest(json_extract_string(document, '$.*')) AS raw_text
    FROM (SELECT *, if(is_object, payload, '{}') AS document FROM records)
),
readings AS (
    SELECT *,
        if(regexp_full_match(raw_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'), raw_text, NULL)
            AS number_text,
        try_cast(number_text AS DOUBLE) AS as_double,
        try_cast(try_cast(number_text AS DECIMAL(38, 0)) AS BIGINT) AS as_bigint,
        try_cast(as_bigint AS INT) AS as_int,
-- include: timestamp_reading
        AS as_timestamp,
-- include: flag_reading
        AS as_boolean
    FROM entries
    JOIN declared USING (taxi_type, field_name)
    WHERE kind <> 'NULL'
)
