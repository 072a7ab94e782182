-- The published price file: every daily price with its station and the names of its places.
-- Readers depend on these columns and their order, so they are spelled out.
SELECT
    date,
    station_id,

    gasoline_95e5, gasoline_95e10, gasoline_95e5_premium, gasoline_98e5, gasoline_98e10,
    diesel_a, diesel_b, diesel_premium,
    bioetanol, biodiesel,
    lpg, cng, lng, hydrogen,

    name, address, town, zip_code, longitude, latitude,
    road_side, restriction, sender, schedule,
    region_id, province_id, municipality_id,
    municipality_name, province_name, region_name
FROM prices_export
