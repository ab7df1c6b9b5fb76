WITH
-- include: trip_terms
SELECT pu_location_id AS location_key, date_trunc('hour', pu_timestamp) AS hour_start,
    pickup_zone AS zone, count(*) AS pickups, sum(total_amount) AS revenue
FROM fact_trips
GROUP BY ALL
