WITH
-- include: redelivered_terms
, per_file AS (SELECT DISTINCT * FROM valid_rows WHERE taxi_type = 'green')
SELECT file_month, delivery_no, count(*) AS row_count,
    (SELECT count(*) FROM per_file WHERE per_file.file_month = landed.file_month) AS valid_trips
FROM green_in_force landed
GROUP BY file_month, delivery_no
