WITH
-- include: trip_terms
, counts AS (
    SELECT taxi_type, count(file_month) AS tested_rows,
        count(file_month) - count(vendor_id) AS "not_null vendor_id",
        count(file_month) - count(pu_timestamp) AS "not_null pu_timestamp",
        count(file_month) - count(do_timestamp) AS "not_null do_timestamp",
        count(file_month) - count(pu_location_id) AS "not_null pu_location_id",
        count(file_month) - count(do_location_id) AS "not_null do_location_id",
        count(file_month) - count(total_amount) AS "not_null total_amount",
        count(*) FILTER (vendor_id NOT BETWEEN 1 AND 2) AS "accepted_values vendor_id",
        count(*) FILTER (ratecode_id NOT BETWEEN 1 AND 6) AS "accepted_values ratecode_id",
        count(*) FILTER (payment_type NOT BETWEEN 1 AND 6) AS "accepted_values payment_type",
        count(pu_location_id) - count(pickup.location_key) AS "relationships pu_location_id",
        count(do_location_id) - count(dropoff.location_key) AS "relationships do_location_id"
    FROM (VALUES ('yellow'), ('green')) feeds (taxi_type)
    LEFT JOIN staged_rows USING (taxi_type)
    LEFT JOIN locations pickup ON pickup.location_key = pu_location_id
    LEFT JOIN locations dropoff ON dropoff.location_key = do_location_id
    GROUP BY taxi_type
)
SELECT taxi_type, split_part(test, ' ', 1) AS test_name, split_part(test, ' ', 2) AS column_name,
    tested_rows, failing_rows, if(failing_rows = 0, 'pass', 'warn') AS status
FROM counts
UNPIVOT (failing_rows FOR test IN (COLUMNS(* EXCLUDE (taxi_type, tested_rows))))
