WITH
-- include: trip_terms
SELECT taxi_type, pickup_month, payment_type,
    ['Credit', 'Cash', 'No Charge', 'Dispute', 'Unknown', 'Voided Trip'][payment_type]
        AS payment_desc,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, pickup_month) AS trip_share,
    count(*) FILTER (tip_amount > 0) AS tipped_trips,
    sum(tip_amount) AS tips, sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM fact_trips
GROUP BY taxi_type, pickup_month, payment_type
