SELECT
    station_id,
    min(date) AS first_date,
    max(date) AS last_date,
    count(DISTINCT date) AS n_days,
    count(*) AS n_rows,
    count(DISTINCT station_text) AS n_id_spellings
FROM identified
GROUP BY station_id
