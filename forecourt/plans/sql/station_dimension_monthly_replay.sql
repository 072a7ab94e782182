-- The earliest row of the last month in which the station appears.
SELECT station_id, unnest(arg_min(station, (-epoch(month), date, attributes)))
FROM described_rows
WHERE NOT is_landed
GROUP BY station_id
