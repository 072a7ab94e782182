WITH sent AS (
    SELECT DISTINCT date, document_id, entry_no, unnest(json_keys(entry)) AS header FROM entry_texts
),
expected AS (
    SELECT date, document_id, entry_no, header FROM entry_cells JOIN headers USING (column_name)
)
SELECT date, header, drift, count(*) AS n_entries, count(DISTINCT document_id) AS n_documents
FROM (
    SELECT *, 'unknown' AS drift FROM (FROM sent EXCEPT FROM expected)
    UNION ALL SELECT *, 'missing' FROM (FROM expected EXCEPT FROM sent)
)
GROUP BY ALL
