SELECT date, station_id, unnest(measures) FROM fact
