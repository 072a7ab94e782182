SELECT
    global_no, date, station_id,
    row_number() OVER (PARTITION BY station_id, measures ORDER BY global_no) AS vector_no,
    global_no - vector_no AS grp
FROM (
    SELECT *, row_number() OVER () AS global_no
    FROM (SELECT date, station_id, unnest(measures), measures FROM fact ORDER BY ALL NULLS FIRST)
)
