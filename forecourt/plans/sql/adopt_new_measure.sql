WITH additives AS (
    SELECT
        document_id, entry_no,
        try_cast(regexp_extract(
            replace(entry ->> 'Precio Aditivo Z', ',', '.'),
            '^[\pZ\t-\r\x85]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\pZ\t-\r\x85]*$', 1
        ) AS DECIMAL(38, 9)) AS additive_z
    FROM entry_texts
),
least_rows AS (
    SELECT date, station_id, min(struct_pack(measures, additive_z)) AS chosen
    FROM typed_rows
    LEFT JOIN additives USING (document_id, entry_no)
    WHERE NOT is_landed OR date BETWEEN '2025-03-25' AND '2025-04-05'
    GROUP BY date, station_id, station_text
)
SELECT date, station_id, unnest(chosen.measures), chosen.additive_z FROM least_rows
