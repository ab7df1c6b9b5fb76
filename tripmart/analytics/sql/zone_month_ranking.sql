WITH
-- include: trip_terms
, ranked AS (
    SELECT taxi_type, pickup_month, pickup_zone AS zone, count(*) AS trips,
        rank() OVER (PARTITION BY taxi_type, pickup_month ORDER BY count(*) DESC) AS place,
        any_value(revenue_year * 12 + revenue_month) AS month_no
    FROM fact_trips
    GROUP BY taxi_type, pickup_month, pickup_zone
)
SELECT present.* EXCLUDE (month_no),
    coalesce(past.trips, 0) AS previous_trips, past.place AS previous_place
FROM ranked present
LEFT JOIN ranked past ON past.taxi_type = present.taxi_type
    AND past.zone IS NOT DISTINCT FROM present.zone AND past.month_no = present.month_no - 1
