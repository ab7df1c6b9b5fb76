WITH
-- include: trip_terms
, marked AS (
    SELECT *, EXISTS (
        FROM staged_rows other
        WHERE other.taxi_type = trip.taxi_type AND other.vendor_id = trip.vendor_id
            AND other.pu_timestamp = trip.pu_timestamp AND other.do_timestamp = trip.do_timestamp
            AND other.pu_location_id = trip.pu_location_id
            AND other.do_location_id = trip.do_location_id
            AND other.total_amount = -trip.total_amount
    ) AS is_reversed
    FROM fact_trips trip
)
SELECT taxi_type, pickup_month, count(*) AS trips,
    count(*) FILTER (is_reversed) AS reversed_trips,
    coalesce(sum(total_amount) FILTER (is_reversed), 0) AS reversed_revenue,
    coalesce(sum(total_amount) FILTER (NOT is_reversed), 0) AS net_revenue
FROM marked
GROUP BY ALL
