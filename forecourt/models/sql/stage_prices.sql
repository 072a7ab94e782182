SELECT
    date, station_id,
    md5(date || '-' || coalesce(station_text, '_dbt_utils_surrogate_key_null_')) AS price_id,
    name, address, town, zip_code, longitude, latitude, road_side, restriction, sender, schedule,
    region_id, province_id, municipality_id,
    unnest(measures)
FROM loaded
