WITH
-- include: trip_terms
, dated AS (
    SELECT *,
        coalesce(date_diff('month', pu_timestamp, (file_month || '-01')::DATE) IN (0, 1), false)
            AS in_time
    FROM timed_rows
),
files AS (
    SELECT taxi_type, file_month, count(*) FILTER (in_time) AS timely,
        count(*) FILTER (NOT in_time) AS set_aside
    FROM dated
    GROUP BY ALL
),
firsts AS (
    SELECT taxi_type, first_month AS file_month, count(*) AS n
    FROM (
        SELECT * EXCLUDE (file_month), min(file_month) AS first_month
        FROM dated
        WHERE in_time
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT taxi_type, file_month, coalesce(n, 0) AS emitted, timely - emitted AS dropped_repeats,
    set_aside
FROM files
LEFT JOIN firsts USING (taxi_type, file_month)
