SELECT
    station_id,
    unnest(arg_max(station, (date, fetched_at, document_id, entry_no))),
    max(date) AS as_of
FROM described_rows
WHERE is_landed AND station_id IS NOT NULL
GROUP BY station_id
