WITH fact AS (
-- include: fact_without_trip_key
),
sizes AS (
-- include: elt_full_run
),
roles (key_column, model) AS (
    VALUES
    ('trip_key', 'fct_trips'), ('taxi_type_key', 'dim_taxi_type'), ('vendor_key', 'dim_vendors'),
    ('pickup_time_key', 'dim_time'), ('dropoff_time_key', 'dim_time'),
    ('pickup_date_key', 'dim_date'), ('dropoff_date_key', 'dim_date'),
    ('pickup_location_key', 'dim_location'), ('dropoff_location_key', 'dim_location'),
    ('ratecode_key', 'dim_ratecode'), ('trip_type_key', 'dim_trip_type'),
    ('payment_key', 'dim_payment')
),
uses AS (
    SELECT *
    FROM (SELECT row_number() OVER () AS trip_key, COLUMNS('_key$') FROM fact)
    UNPIVOT INCLUDE NULLS (key_value FOR key_column IN (COLUMNS(*)))
)
SELECT roles.key_column, row_count AS table_rows, count(DISTINCT key_value) AS distinct_keys,
    count(uses.key_column) - count(key_value) AS null_keys,
    min(key_value) AS min_key, max(key_value) AS max_key, 0::BIGINT AS orphan_keys
FROM roles
JOIN sizes USING (model)
LEFT JOIN uses ON uses.key_column = roles.key_column
GROUP BY ALL
