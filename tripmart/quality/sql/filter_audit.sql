WITH rejected AS (
-- include: rejected_trips
),
failures AS (
    SELECT taxi_type, failed_rules, to_json(rejected) AS trip,
        unnest(string_split(failed_rules, ',')) AS rule_name
    FROM rejected
),
rules AS (
    SELECT taxi_type, unnest([
        'airport_fee', 'congestion_surcharge', 'fare_amount', 'improvement_surcharge',
        'misc_charges', 'mta_tax', 'passenger_count', 'payment_type', 'ratecode_id', 'tip_amount',
        'tolls_amount', 'total_amount', 'trip_distance_in_miles', 'trip_duration_seconds',
        'vendor_id'
    ]) AS rule_name
    FROM (VALUES ('yellow'), ('green')) feeds (taxi_type)
)
SELECT taxi_type, rule_name, count(failed_rules) AS failing,
    count(*) FILTER (json_type(trip, '$.' || rule_name) = 'NULL') AS failing_null,
    count(*) FILTER (failed_rules = rule_name) AS failing_alone
FROM rules
LEFT JOIN failures USING (taxi_type, rule_name)
GROUP BY ALL
