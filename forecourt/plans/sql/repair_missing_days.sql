WITH missing AS (
    SELECT unnest(generate_series(DATE '2024-11-01', DATE '2025-04-05', INTERVAL 1 DAY))::DATE AS date
    EXCEPT SELECT date FROM raw_gas_prices
),
fetched AS (SELECT date, count(*) AS n FROM price_snapshots GROUP BY date),
decoded AS (
    SELECT
        date,
        count(*) FILTER (is_sound) AS n_sound,
        count(*) FILTER (NOT is_sound) AS n_malformed,
        count(DISTINCT [station_text]) FILTER (is_sound) AS n_keys
    FROM (SELECT *, station_text IS NULL OR station_id IS NOT NULL AS is_sound FROM landed)
    GROUP BY date
)
SELECT
    date,
    CASE WHEN n_sound > 0 THEN 'repaired' WHEN n > 0 THEN 'unusable' ELSE 'not_fetched' END AS status,
    coalesce(n, 0) AS n_documents,
    coalesce(n_sound, 0) AS n_appended,
    coalesce(n_malformed, 0) AS n_set_aside,
    coalesce(n_keys, 0) AS n_fact_rows
FROM missing
LEFT JOIN fetched USING (date)
LEFT JOIN decoded USING (date)
