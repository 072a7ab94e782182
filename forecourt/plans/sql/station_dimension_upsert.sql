-- A row of the run's month comes before any older one.
SELECT station_id, unnest(arg_min(station, (month < '2025-01-01', date, attributes)))
FROM described_rows
WHERE NOT is_landed AND month <= '2025-01-01'
GROUP BY station_id
