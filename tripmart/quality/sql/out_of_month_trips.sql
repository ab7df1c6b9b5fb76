SELECT taxi_type, file_month,
    date_diff('month', (file_month || '-01')::DATE, pu_timestamp)::INT AS month_offset,
    count(*) AS row_count, min(pu_timestamp) AS first_pickup, max(pu_timestamp) AS last_pickup
FROM (
-- include: staged_feeds
)
GROUP BY ALL
