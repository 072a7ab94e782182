SELECT date, station_id, unnest(measures), document_id
FROM (
    SELECT DISTINCT ON (date, station_id) *
    FROM landed
    WHERE station_id IS NOT NULL
    ORDER BY fetched_at DESC, document_id DESC, entry_no DESC
)
