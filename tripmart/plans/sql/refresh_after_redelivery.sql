WITH old_state AS (
    WITH
-- include: trip_terms
    SELECT false AS is_after, revenue_year, revenue_month, total_amount FROM fact_trips
),
new_state AS (
    WITH
-- include: redelivered_terms
    SELECT true AS is_after, revenue_year, revenue_month, total_amount FROM fact_trips
)
SELECT revenue_year, revenue_month,
    count(*) FILTER (NOT is_after) AS trips_before,
    count(*) FILTER (is_after) AS trips_after,
    coalesce(sum(total_amount) FILTER (NOT is_after), 0) AS revenue_before,
    coalesce(sum(total_amount) FILTER (is_after), 0) AS revenue_after
FROM (FROM old_state UNION ALL FROM new_state)
GROUP BY ALL
