SELECT station_id, unnest(arg_min(station, (-epoch(date), attributes))), max(date) AS as_of
FROM described_rows
WHERE NOT is_landed AND station_id IS NOT NULL
GROUP BY station_id
