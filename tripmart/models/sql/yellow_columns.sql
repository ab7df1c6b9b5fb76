-- Fragment: the staged columns of a yellow row.
vendorid AS vendor_id, tpep_pickup_datetime AS pu_timestamp, tpep_dropoff_datetime AS do_timestamp,
trip_distance AS trip_distance_in_miles, pulocationid AS pu_location_id,
dolocationid AS do_location_id, passenger_count, ratecodeid AS ratecode_id, payment_type,
fare_amount, extra AS misc_charges, mta_tax, improvement_surcharge, tip_amount, tolls_amount,
total_amount, congestion_surcharge, airport_fee, NULL::INT AS trip_type
