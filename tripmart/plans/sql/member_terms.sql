-- Fragment: the dates and times of valid trips, each with the first file that has it.
-- include: trip_terms
, members AS (
    SELECT 'date' AS dim_name, date_ts::VARCHAR AS member, min(file_month) AS first_file_month
    FROM trip_ends
    GROUP BY ALL
    UNION ALL
    SELECT 'time', time_ts, min(file_month) FROM trip_ends GROUP BY ALL
)
