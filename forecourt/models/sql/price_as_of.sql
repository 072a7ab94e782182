SELECT asked.station_id, asked.date, known.date AS price_date, unnest(known.measures)
FROM (SELECT DISTINCT station_id, date FROM landed WHERE station_id IS NOT NULL) AS asked
ASOF LEFT JOIN station_days AS known
    ON asked.station_id = known.station_id AND asked.date >= known.date
