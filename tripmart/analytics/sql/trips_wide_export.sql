WITH
-- include: trip_terms
SELECT taxi_type,
    ['Creative Mobile Technologies, LLC', 'VeriFone Inc.'][vendor_id] AS vendor,
    pickup_date,
    ['night', 'morning', 'afternoon', 'evening'][1 + hour_of_day // 6] AS pickup_time_of_day,
    pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
    ['Standard Rate', 'JFK', 'Newark', 'Nassau or Westchester', 'Negotiated Fare', 'Group Ride']
        [ratecode_id] AS ratecode,
    ['Credit', 'Cash', 'No Charge', 'Dispute', 'Unknown', 'Voided Trip'][payment_type]
        AS payment_desc,
    MAP {1: 'Street-hail', 2: 'Dispatch'}[trip_type] AS trip_type,
    trip_duration_seconds, trip_distance_in_miles, passenger_count,
    fare_amount, tip_amount, total_amount
FROM fact_trips
