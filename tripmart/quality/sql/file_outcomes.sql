-- Fragment: what became of the rows of each file, given the stages of cleaning.
, owned AS (
    SELECT * EXCLUDE (file_month), min(file_month) AS first_month FROM judged_rows GROUP BY ALL
),
outcomes AS (
    SELECT taxi_type, first_month AS file_month, total_amount,
        CASE
            WHEN failed_rules <> '' THEN 'invalid'
            WHEN pu_location_id IN (SELECT location_key FROM locations)
                AND do_location_id IN (SELECT location_key FROM locations) THEN 'fact'
            ELSE 'unmatched'
        END AS outcome
    FROM owned
)
SELECT taxi_type, file_month, raw_rows,
    raw_rows - count(outcome) AS repeated_rows,
    count(*) FILTER (outcome = 'invalid') AS invalid_trips,
    count(*) FILTER (outcome = 'unmatched') AS unmatched_trips,
    count(*) FILTER (outcome = 'fact') AS fact_trips,
    coalesce(sum(total_amount) FILTER (outcome = 'fact'), 0) AS fact_revenue
FROM (SELECT taxi_type, file_month, count(*) AS raw_rows FROM staged_rows GROUP BY ALL)
LEFT JOIN outcomes USING (taxi_type, file_month)
GROUP BY taxi_type, file_month, raw_rows
