WITH
-- include: trip_terms
, calendar AS (
    SELECT 'monthly_revenue' AS report, pickup_month AS label, taxi_type, total_amount AS amount
    FROM fact_trips
    UNION ALL
    SELECT 'peak_hours', strftime(pu_timestamp, '%H'), taxi_type, 1 FROM fact_trips
),
padded AS (
    SELECT * FROM calendar
    UNION ALL
    SELECT report, label, unnest(['yellow', 'green']), 0 FROM calendar
)
SELECT report, dense_rank() OVER (PARTITION BY report ORDER BY label)::INT AS row_no,
    taxi_type, label, sum(amount) AS amount
FROM padded
GROUP BY report, label, taxi_type
UNION ALL
SELECT 'top_' || taxi_type || '_zones',
    row_number() OVER (PARTITION BY taxi_type ORDER BY count(*) DESC, pickup_zone NULLS LAST)::INT
        AS row_no,
    taxi_type, pickup_zone, count(*)
FROM fact_trips
GROUP BY taxi_type, pickup_zone
QUALIFY row_no <= 10
