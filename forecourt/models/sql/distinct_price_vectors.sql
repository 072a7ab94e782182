SELECT station_id, unnest(measures), date FROM price_vectors
