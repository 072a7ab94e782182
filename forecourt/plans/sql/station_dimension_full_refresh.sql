SELECT station_id, unnest(station) FROM dimension
