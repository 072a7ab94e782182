WITH cells AS (
    SELECT 'prices' AS model, column_name, value
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (
            SELECT
                station_id, date, md5(concat(date, station_text)) AS price_id,
                road_side, restriction, sender, region_id, province_id, municipality_id
            FROM loaded
        )
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT list_name, 'id', id::VARCHAR FROM lists
    UNION ALL SELECT list_name, 'name', name FROM lists
    UNION ALL
    SELECT list_name, if(list_name = 'provinces', 'region_id', 'province_id'), parent_id::VARCHAR
    FROM lists
),
declared(check_name, model, column_names) AS (VALUES
    ('not_null', 'prices', ['station_id', 'date', 'price_id', 'restriction', 'sender']),
    ('not_null', 'prices', ['region_id', 'province_id', 'municipality_id']),
    ('not_null', 'municipalities', ['province_id', 'name']),
    ('not_null', 'provinces', ['region_id']),
    ('not_null', 'regions', ['name']),
    ('unique', 'municipalities', ['id']),
    ('unique', 'provinces', ['id', 'name']),
    ('unique', 'regions', ['id']),
    ('accepted_values', 'prices', ['road_side', 'restriction', 'sender']),
    ('relationships', 'prices', ['region_id', 'province_id', 'municipality_id']),
    ('relationships', 'municipalities', ['province_id']),
    ('relationships', 'provinces', ['region_id'])
),
counted_values AS (
    SELECT model, column_name, cells.value, count(*) AS n, allowed.value IS NULL AS is_unlisted
    FROM cells
    LEFT JOIN allowed USING (column_name, value)
    GROUP BY ALL
),
outcomes AS (
    SELECT
        model, column_name, check_name,
        coalesce(sum(CASE
            WHEN value IS NULL THEN if(check_name = 'not_null', n, 0)
            WHEN check_name = 'unique' AND n > 1 THEN 1
            WHEN check_name = 'accepted_values' AND is_unlisted THEN 1
            WHEN check_name = 'relationships' AND is_unlisted THEN n
        END), 0)::BIGINT AS failures
    FROM (SELECT check_name, model, unnest(column_names) AS column_name FROM declared)
    LEFT JOIN counted_values USING (model, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'prices', measure, 'non_negative', count(*) FILTER (value < 0)
    FROM measure_names
    LEFT JOIN measure_cells USING (measure)
    GROUP BY measure
)
SELECT *, failures = 0 AS passed FROM outcomes
