WITH
-- include: trip_terms
SELECT place AS date_key, date_ts AS date,
    strftime(date_ts, '%Y')::INT AS year,
    (strftime(date_ts, '%m')::INT + 2) // 3 AS quarter,
    strftime(date_ts, '%m')::INT AS month,
    strftime(date_ts, '%b') AS monthname,
    strftime(date_ts, '%V')::INT AS week,
    strftime(date_ts, '%d')::INT AS day,
    strftime(date_ts, '%a') AS day_of_week
FROM date_keys
ORDER BY place
