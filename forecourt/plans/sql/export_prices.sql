SELECT * EXCLUDE (perc_bioetanol, perc_methyl_ester)
FROM (
    SELECT date, station_id, unnest(measures), unnest(station)
    FROM fact
    LEFT JOIN dimension USING (station_id)
)
