WITH
-- include: trip_terms
SELECT taxi_type, pickup_borough, dropoff_borough, count(*) AS trips,
    sum(passenger_count)::BIGINT AS passengers, sum(total_amount) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, pickup_borough) AS outbound_share
FROM fact_trips
GROUP BY taxi_type, pickup_borough, dropoff_borough
