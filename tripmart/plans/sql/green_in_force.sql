-- Fragment: the green rows of each month's highest delivery.
SELECT *
FROM (SELECT *, 0 AS delivery_no FROM green_tripdata UNION ALL BY NAME FROM green_redeliveries)
QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY file_month)
