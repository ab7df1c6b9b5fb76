WITH
-- include: trip_terms
, days AS (
    SELECT taxi_type, pickup_date, count(*) AS trips, sum(total_amount) AS revenue
    FROM fact_trips
    GROUP BY ALL
)
SELECT today.*,
    sum(past.revenue) FILTER (today.pickup_date - past.pickup_date <= 6) AS revenue_7d,
    sum(past.revenue) FILTER (last_day(past.pickup_date) = last_day(today.pickup_date))
        AS revenue_month_to_date
FROM days today
JOIN days past ON past.taxi_type = today.taxi_type
    AND past.pickup_date BETWEEN today.pickup_date - 31 AND today.pickup_date
GROUP BY ALL
