WITH
-- include: trip_terms
, gaps AS (
    SELECT *, total_amount - (
        fare_amount + misc_charges + mta_tax + improvement_surcharge + tip_amount + tolls_amount
        + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0)
    ) AS gap
    FROM fact_trips
)
SELECT taxi_type, vendor_id, pickup_month, count(*) AS trips,
    count(*) FILTER (gap > 0.005) AS above_charges,
    count(*) FILTER (gap < -0.005) AS below_charges,
    coalesce(sum(abs(gap)) FILTER (gap > 0.005 OR gap < -0.005), 0) AS absolute_gap
FROM gaps
GROUP BY ALL
