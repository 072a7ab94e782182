WITH offences AS (
    SELECT
        column_name, value, date,
        if(column_name LIKE '%id', 'relationships', 'accepted_values') AS check_name
    FROM (
        SELECT date, road_side, restriction, sender, COLUMNS('^(?:reg|prov|mun).*_id$')::VARCHAR
        FROM loaded
    )
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (date))))
    ANTI JOIN allowed USING (column_name, value)
    UNION ALL
    SELECT column_name, text, date, 'non_negative'
    FROM raw_cells
    WHERE column_name IN (FROM measure_names) AND try_cast(number_text AS DECIMAL(38, 9)) < 0
)
SELECT
    column_name, value, check_name,
    count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM offences
GROUP BY ALL
