SELECT date, station_id, unnest(min(measures))
FROM typed_rows
WHERE is_landed = (date BETWEEN '2025-03-24' AND '2025-04-02')
GROUP BY date, station_id, station_text
