WITH new_fact AS (
    SELECT date, station_id, min(measures) AS measures
    FROM typed_rows
    WHERE NOT is_landed OR date BETWEEN '2025-03-25' AND '2025-04-05'
    GROUP BY date, station_id, station_text
),
new_dimension AS (
    SELECT
        station_id,
        arg_min(station, (month NOT IN ('2025-03-01', '2025-04-01'), date, attributes)) AS station
    FROM described_rows
    WHERE NOT is_landed OR date BETWEEN '2025-03-25' AND '2025-04-05'
    GROUP BY station_id
)
SELECT * EXCLUDE (perc_bioetanol, perc_methyl_ester)
FROM (
    SELECT date, station_id, unnest(measures), unnest(station)
    FROM new_fact
    LEFT JOIN new_dimension USING (station_id)
)
