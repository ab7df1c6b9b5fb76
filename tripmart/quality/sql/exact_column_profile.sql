-- The true values that approx_column_profile estimates.
WITH staged_rows AS (
-- include: staged_feeds
),
cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (taxi_type, file_month))))
)
SELECT taxi_type, file_month, column_name, count(*) AS row_count,
    count(*) - count(cell) AS null_rows,
    count(DISTINCT if(cell = '-0.0', '0.0', cell)) AS approx_distinct
FROM cells
GROUP BY ALL
