WITH
-- include: trip_terms
SELECT place AS time_key, time_ts AS time,
    time_ts[1:2]::INT AS hour, time_ts[4:5]::INT AS minute, time_ts[7:8]::INT AS second,
    ['night', 'morning', 'afternoon', 'evening'][1 + time_ts[1:2]::INT // 6] AS time_of_day
FROM time_keys
