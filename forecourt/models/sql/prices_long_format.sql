SELECT date, station_id, fuel, price
FROM (SELECT date, station_id, unnest(measures) FROM station_days)
UNPIVOT (price FOR fuel IN (COLUMNS(* EXCLUDE (date, station_id))))
WHERE fuel NOT LIKE 'perc%'
