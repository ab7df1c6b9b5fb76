-- Fragment: the staged columns of a green row.
vendorid AS vendor_id, lpep_pickup_datetime AS pu_timestamp, lpep_dropoff_datetime AS do_timestamp,
trip_distance AS trip_distance_in_miles, pulocationid AS pu_location_id,
dolocationid AS do_location_id, passenger_count, ratecodeid AS ratecode_id, payment_type,
fare_amount, extra AS misc_charges, mta_tax, improvement_surcharge, tip_amount, tolls_amount,
total_amount, NULL::DOUBLE AS congestion_surcharge, NULL::DOUBLE AS airport_fee, trip_type
