SELECT locationid AS location_key, trim(borough, '"') AS borough, trim(zone, '"') AS zone,
    trim(service_zone, '"') AS service_zone
FROM taxi_zone_lookup
