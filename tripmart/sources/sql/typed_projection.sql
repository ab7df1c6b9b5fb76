WITH
-- include: record_terms
SELECT record_id, records.taxi_type,
    max(as_int) FILTER (field_name = 'VendorID') AS vendorid,
    max(as_timestamp) FILTER (field_name LIKE '%pickup_datetime') AS pickup_datetime,
    max(as_timestamp) FILTER (field_name LIKE '%dropoff_datetime') AS dropoff_datetime,
    max(as_double) FILTER (field_name = 'trip_distance') AS trip_distance,
    max(as_bigint) FILTER (field_name = 'PULocationID') AS pulocationid,
    max(as_bigint) FILTER (field_name = 'DOLocationID') AS dolocationid,
    max(as_int) FILTER (field_name = 'passenger_count') AS passenger_count,
    max(as_int) FILTER (field_name = 'RatecodeID') AS ratecodeid,
    max(as_boolean) FILTER (field_name = 'store_and_fwd_flag') AS store_and_fwd_flag,
    max(as_int) FILTER (field_name = 'payment_type') AS payment_type,
    max(as_double) FILTER (field_name = 'fare_amount') AS fare_amount,
    max(as_double) FILTER (field_name = 'extra') AS extra,
    max(as_double) FILTER (field_name = 'mta_tax') AS mta_tax,
    max(as_double) FILTER (field_name = 'improvement_surcharge') AS improvement_surcharge,
    max(as_double) FILTER (field_name = 'tip_amount') AS tip_amount,
    max(as_double) FILTER (field_name = 'tolls_amount') AS tolls_amount,
    max(as_double) FILTER (field_name = 'total_amount') AS total_amount,
    max(as_double) FILTER (field_name = 'congestion_surcharge') AS congestion_surcharge,
    max(as_double) FILTER (field_name = 'airport_fee') AS airport_fee,
    max(as_int) FILTER (field_name = 'trip_type') AS trip_type
FROM records
LEFT JOIN readings USING (record_id)
GROUP BY ALL
