-- Fragment: the staged rows of the months that came as JSON.
SELECT replace(right(object_key, 7), '/', '-') AS file_month,
    typed.* EXCLUDE (record_id, store_and_fwd_flag) RENAME (
        vendorid AS vendor_id, pickup_datetime AS pu_timestamp, dropoff_datetime AS do_timestamp,
        trip_distance AS trip_distance_in_miles, pulocationid AS pu_location_id,
        dolocationid AS do_location_id, ratecodeid AS ratecode_id, extra AS misc_charges
    )
FROM (
-- include: typed_projection
) typed
JOIN landed_records USING (record_id)
