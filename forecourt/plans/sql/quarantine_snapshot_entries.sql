WITH screened AS (
    SELECT
        document_id, entry_no, landed.date,
        CASE
            WHEN sent.n_required < 6 THEN 'missing_value'
            WHEN list_count([station_id, region_id, province_id, municipality_id]) < 4
                THEN 'malformed_id'
            WHEN road_side NOT IN ('D', 'I', 'N')
                OR restriction NOT IN ('P', 'A', 'R')
                OR sender NOT IN ('DM', 'OM') THEN 'bad_code'
            WHEN sent.n_measures > len([value FOR value IN typed.measure_list IF value >= 0])
                THEN 'bad_measure'
        END AS reason
    FROM landed
    JOIN (
        SELECT
            document_id, entry_no,
            list_count([station_id, region_id, province_id, municipality_id, restriction, sender])
                AS n_required,
            list_count([*COLUMNS('^(gasoline|diesel|bio|perc|lpg|cng|lng|hydrogen)')]) AS n_measures
        FROM entries
    ) AS sent USING (document_id, entry_no)
    JOIN (
        SELECT document_id, entry_no, [*COLUMNS(* EXCLUDE (document_id, entry_no))] AS measure_list
        FROM (SELECT document_id, entry_no, unnest(measures) FROM landed)
    ) AS typed USING (document_id, entry_no)
)
FROM screened WHERE reason IS NOT NULL
UNION ALL
SELECT document_id, NULL, date, 'bad_document' FROM landed_documents WHERE is_broken
