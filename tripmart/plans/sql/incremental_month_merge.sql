WITH
-- include: trip_terms
, held AS (
    SELECT taxi_type, file_month, count(*) AS n FROM (SELECT DISTINCT * FROM valid_rows) GROUP BY ALL
),
first_held AS (
    SELECT taxi_type, first_month AS file_month, count(*) AS n
    FROM (SELECT * EXCLUDE (file_month), min(file_month) AS first_month FROM valid_rows GROUP BY ALL)
    GROUP BY ALL
)
SELECT taxi_type, file_month,
    coalesce(held.n, 0) AS valid_trips,
    coalesce(first_held.n, 0) AS inserted,
    coalesce(held.n, 0) - inserted AS already_present,
    sum(inserted) OVER (PARTITION BY taxi_type ORDER BY file_month)::BIGINT AS stored_after
FROM (SELECT DISTINCT taxi_type, file_month FROM staged_rows)
LEFT JOIN held USING (taxi_type, file_month)
LEFT JOIN first_held USING (taxi_type, file_month)
