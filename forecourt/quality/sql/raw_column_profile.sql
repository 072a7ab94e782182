SELECT
    date_trunc('month', date)::DATE AS month,
    column_name,
    count(*) AS n_rows,
    count(*) - count(text) AS n_null,
    count(DISTINCT text) AS n_distinct,
    count(*) FILTER (text <> trimmed_text) AS n_padded,
    max(length(text)) AS max_length,
    count(text) FILTER (CASE
        WHEN column_name LIKE '%id'
            THEN try_cast(regexp_extract(trimmed_text, '^[+-]?[0-9]+$') AS BIGINT) IS NULL
        WHEN column_name LIKE '%itude' THEN number_text = ''
        WHEN column_name IN (FROM measure_names)
            THEN try_cast(number_text AS DECIMAL(38, 9)) IS NULL
    END) AS n_unreadable
FROM raw_cells
GROUP BY month, column_name
