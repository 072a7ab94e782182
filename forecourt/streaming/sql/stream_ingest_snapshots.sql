SELECT document_id, entry_no, * EXCLUDE (is_landed, document_id, entry_no, fetched_at)
FROM raw_rows
WHERE is_landed
