WITH
-- include: trip_terms
, zone_names AS (SELECT DISTINCT taxi_type, pickup_zone FROM fact_trips)
SELECT *
FROM (
    VALUES
    ('stg_yellow', 'staging', (SELECT count(*) FROM yellow_tripdata)),
    ('stg_green', 'staging', (SELECT count(*) FROM green_tripdata)),
    ('all_trips', 'intermediate', (SELECT count(*) FROM distinct_trips)),
    ('filtered_trips', 'intermediate', (SELECT count(*) FROM valid_trips)),
    ('combined_dates', 'intermediate', (SELECT count(*) FROM date_keys)),
    ('combined_times', 'intermediate', (SELECT count(*) FROM time_keys)),
    ('dim_date', 'marts', (SELECT count(*) FROM date_keys)),
    ('dim_time', 'marts', (SELECT count(*) FROM time_keys)),
    ('dim_payment', 'marts', (SELECT count(DISTINCT payment_type) FROM valid_trips)),
    ('dim_ratecode', 'marts', (SELECT count(DISTINCT ratecode_id) FROM valid_trips)),
    ('dim_trip_type', 'marts', (SELECT count(DISTINCT [trip_type]) FROM valid_trips)),
    ('dim_vendors', 'marts', (SELECT count(DISTINCT vendor_id) FROM valid_trips)),
    ('dim_taxi_type', 'marts', 2),
    ('dim_location', 'marts', (SELECT count(*) FROM locations)),
    ('fct_trips', 'marts', (SELECT count(*) FROM fact_trips)),
    ('monthly_revenue', 'report', (SELECT count(DISTINCT pickup_month) FROM fact_trips)),
    ('peak_hours', 'report', (SELECT count(DISTINCT hour_of_day) FROM fact_trips)),
    ('top_green_zones', 'report',
        (SELECT least(count(*), 10) FROM zone_names WHERE taxi_type = 'green')),
    ('top_yellow_zones', 'report',
        (SELECT least(count(*), 10) FROM zone_names WHERE taxi_type = 'yellow'))
) models (model, layer, row_count)
