WITH
-- include: trip_terms
, versions AS (
    SELECT *,
        row_number() OVER (meter_run ORDER BY total_amount) AS from_lowest,
        row_number() OVER (meter_run ORDER BY total_amount DESC) AS from_highest
    FROM fact_trips
    WINDOW meter_run AS (
        PARTITION BY taxi_type, vendor_id, pu_timestamp, do_timestamp, pu_location_id, do_location_id
    )
)
SELECT taxi_type, pickup_month, count(*) AS trips,
    count(*) FILTER (from_lowest = 2) AS conflicting_runs,
    count(*) FILTER (from_lowest > 1) AS surplus_trips,
    coalesce(sum(total_amount) FILTER (from_highest > 1), 0) AS min_surplus_revenue,
    coalesce(sum(total_amount) FILTER (from_lowest > 1), 0) AS max_surplus_revenue
FROM versions
GROUP BY ALL
