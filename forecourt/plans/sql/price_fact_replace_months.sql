SELECT date, station_id, unnest(min(measures))
FROM typed_rows
WHERE NOT is_landed OR month BETWEEN '2025-01-01' AND '2025-01-31'
GROUP BY date, station_id, station_text
