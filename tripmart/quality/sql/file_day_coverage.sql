WITH staged_rows AS (
-- include: staged_feeds
),
files AS (SELECT DISTINCT taxi_type, file_month, (file_month || '-01')::DATE AS first FROM staged_rows),
days AS (
    SELECT taxi_type, file_month,
        unnest(generate_series(first, last_day(first), INTERVAL 1 DAY))::DATE AS pickup_date
    FROM files
),
counted AS (
    SELECT taxi_type, file_month, pickup_date, coalesce(sum(copies), 0)::BIGINT AS row_count,
        count(copies) AS distinct_trips
    FROM days
    LEFT JOIN (
        SELECT *, pu_timestamp::DATE AS pickup_date, count(*) AS copies FROM staged_rows GROUP BY ALL
    )
        USING (taxi_type, file_month, pickup_date)
    GROUP BY ALL
)
SELECT *,
    median(nullif(row_count, 0)) OVER (
        PARTITION BY taxi_type, dayofweek(pickup_date)
        ORDER BY 12 * year(pickup_date) + month(pickup_date) RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING
    ) AS usual_rows,
    CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN row_count < usual_rows / 2 THEN 'thin'
        WHEN row_count > usual_rows * 1.5 THEN 'heavy'
        WHEN row_count > distinct_trips * 1.5 THEN 'doubled'
        ELSE 'usual'
    END AS status
FROM counted
