WITH cells AS (
    FROM (
        SELECT is_landed, date, station_id, unnest(min(measures))
        FROM typed_rows
        WHERE station_id IS NOT NULL AND date IN (FROM refetched_dates)
        GROUP BY is_landed, date, station_id
    )
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (is_landed, date, station_id))))
),
verdicts AS (
    SELECT
        date, measure,
        CASE
            WHEN new.is_landed IS NULL THEN 'only_loaded'
            WHEN old.is_landed IS NULL THEN 'only_refetched'
            WHEN old.value IS NULL AND new.value IS NULL THEN 'both_null'
            WHEN old.value IS NULL THEN 'null_loaded'
            WHEN new.value IS NULL THEN 'null_refetched'
            ELSE if(old.value = new.value, 'equal', 'different')
        END AS verdict
    FROM (FROM cells WHERE NOT is_landed) AS old
    FULL JOIN (FROM cells WHERE is_landed) AS new USING (date, station_id, measure)
)
SELECT
    date, measure,
    count(*) FILTER (verdict = 'equal') AS n_equal,
    count(*) FILTER (verdict = 'different') AS n_different,
    count(*) FILTER (verdict = 'both_null') AS n_both_null,
    count(*) FILTER (verdict = 'null_loaded') AS n_null_loaded,
    count(*) FILTER (verdict = 'null_refetched') AS n_null_refetched,
    count(*) FILTER (verdict = 'only_loaded') AS n_only_loaded,
    count(*) FILTER (verdict = 'only_refetched') AS n_only_refetched
FROM (
    SELECT date, unnest((SELECT list(measure) FROM measure_names)) AS measure FROM refetched_dates
)
LEFT JOIN verdicts USING (date, measure)
GROUP BY date, measure
