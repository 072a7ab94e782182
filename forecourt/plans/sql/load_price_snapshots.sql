SELECT * EXCLUDE (is_landed, document_id, entry_no, fetched_at)
FROM raw_rows
WHERE is_landed AND date BETWEEN '2024-11-01' AND '2025-04-05'
