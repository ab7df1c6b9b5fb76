-- Fragment: the yellow archive in the column types of the current files.
WITH texts AS (
-- include: parse_timestamps
)
SELECT yellow_archive.* REPLACE (
    pickup.parsed AS tpep_pickup_datetime,
    dropoff.parsed AS tpep_dropoff_datetime,
    try_cast(round(passenger_count) AS INT) AS passenger_count,
    try_cast(round(ratecodeid) AS INT) AS ratecodeid,
    try_cast(round(payment_type) AS INT) AS payment_type
)
FROM yellow_archive
LEFT JOIN texts pickup ON pickup.raw_text = tpep_pickup_datetime
LEFT JOIN texts dropoff ON dropoff.raw_text = tpep_dropoff_datetime
