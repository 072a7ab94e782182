SELECT station_id, unnest(station), min(date) AS min_date, max(date) AS max_date
FROM dimension
LEFT JOIN price_vectors USING (station_id)
GROUP BY station_id, station
