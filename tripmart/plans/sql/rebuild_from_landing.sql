WITH offered AS (
    SELECT *, 0 AS turn FROM (
-- include: staged_feeds
    )
    UNION ALL BY NAME
    SELECT *, -2 AS turn FROM (
-- include: staged_records
    )
    UNION ALL BY NAME
    SELECT 'yellow' AS taxi_type, file_month, -1 AS turn,
-- include: yellow_columns
    FROM (SELECT *, NULL::DOUBLE AS airport_fee FROM (
-- include: converted_archive
    ))
    UNION ALL BY NAME
    SELECT 'green' AS taxi_type, file_month, delivery_no AS turn,
-- include: green_columns
    FROM green_redeliveries
),
staged_rows AS (
    SELECT * EXCLUDE (turn)
    FROM offered
    QUALIFY turn = max(turn) OVER (PARTITION BY taxi_type, file_month)
),
-- include: cleaning_terms
SELECT taxi_type, pickup_date, place AS pickup_date_key,
    count(*) AS trips, sum(total_amount) AS revenue,
    sum(sum(total_amount)) OVER (PARTITION BY taxi_type, pickup_month) AS month_revenue
FROM fact_trips
JOIN date_keys ON date_ts = pickup_date
GROUP BY taxi_type, pickup_month, pickup_date, place
