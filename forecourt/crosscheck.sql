-- Named subqueries shared by the cross-check statements, in DuckDB's dialect.
-- DuckDB compares structs field by field with nulls last, so min(measures) is "the least measures".
WITH

-- The source's JSON header for each raw text column.
headers(column_name, header) AS (VALUES
    ('municipality', 'Municipio'),
    ('municipality_id', 'IDMunicipio'),
    ('province', 'Provincia'),
    ('province_id', 'IDProvincia'),
    ('region_id', 'IDCCAA'),
    ('town', 'Localidad'),
    ('address', 'Dirección'),
    ('longitude', 'Longitud (WGS84)'),
    ('latitude', 'Latitud'),
    ('road_side', 'Margen'),
    ('name', 'Rótulo'),
    ('restriction', 'Tipo Venta'),
    ('sender', 'Remisión'),
    ('schedule', 'Horario'),
    ('zip_code', 'C.P.'),
    ('station_id', 'IDEESS'),
    ('gasoline_95e5', 'Precio Gasolina 95 E5'),
    ('gasoline_95e10', 'Precio Gasolina 95 E10'),
    ('gasoline_95e5_premium', 'Precio Gasolina 95 E5 Premium'),
    ('gasoline_98e5', 'Precio Gasolina 98 E5'),
    ('gasoline_98e10', 'Precio Gasolina 98 E10'),
    ('diesel_a', 'Precio Gasoleo A'),
    ('diesel_b', 'Precio Gasoleo B'),
    ('diesel_premium', 'Precio Gasoleo Premium'),
    ('bioetanol', 'Precio Bioetanol'),
    ('biodiesel', 'Precio Biodiesel'),
    ('perc_bioetanol', '% BioEtanol'),
    ('perc_methyl_ester', '% Éster metílico'),
    ('lpg', 'Precio Gases licuados del petróleo'),
    ('cng', 'Precio Gas Natural Comprimido'),
    ('lng', 'Precio Gas Natural Licuado'),
    ('hydrogen', 'Precio Hidrogeno')
),
measure_names(measure) AS (
    SELECT column_name FROM headers WHERE regexp_matches(header, '^(Precio|%) ')
),

-- Every text of the raw table on a row of its own. number_text is empty unless it reads as one.
raw_cells AS (
    SELECT
        date, column_name, text,
        regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS trimmed_text,
        regexp_extract(
            replace(trimmed_text, ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
        ) AS number_text
    FROM raw_gas_prices
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (date))))
),

landed_documents AS (
    SELECT
        document_id, date, fetched_at,
        json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' AS is_broken,
        coalesce(json_extract(try_cast(body AS JSON), '$.ListaEESSPrecio[*]'), []) AS entry_list
    FROM price_snapshots
),
entry_texts AS (
    SELECT
        document_id, date, fetched_at,
        generate_subscripts(entry_list, 1) AS entry_no,
        unnest(entry_list) AS entry
    FROM landed_documents
),
entry_cells AS (
    SELECT
        document_id, entry_no, fetched_at, date, column_name,
        json_extract_string(entry, '/' || header) AS text
    FROM entry_texts, headers
),
-- The entries as raw rows, after their origin.
entries AS (
    PIVOT entry_cells
    ON column_name IN (
        municipality, municipality_id, province, province_id, region_id, town, address, longitude,
        latitude, road_side, name, restriction, sender, schedule, zip_code, station_id,
        gasoline_95e5, gasoline_95e10, gasoline_95e5_premium, gasoline_98e5, gasoline_98e10,
        diesel_a, diesel_b, diesel_premium, bioetanol, biodiesel, perc_bioetanol,
        perc_methyl_ester, lpg, cng, lng, hydrogen
    )
    USING min(CASE WHEN regexp_matches(text, '[^\pZ\t-\r\x85]') THEN text END)
    GROUP BY document_id, entry_no, fetched_at, date
),

-- Loaded rows and landed entries together, typed in three steps. Unreadable values become null.
raw_rows AS NOT MATERIALIZED (
    SELECT *, false AS is_landed FROM raw_gas_prices
    UNION ALL BY NAME
    SELECT *, true AS is_landed FROM entries
),
trimmed_rows AS NOT MATERIALIZED (
    SELECT
        is_landed, document_id, entry_no, fetched_at, date, station_id AS station_text,
        regexp_replace(
            COLUMNS(* EXCLUDE (is_landed, document_id, entry_no, fetched_at, date)),
            '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        )
    FROM raw_rows
),
readable_rows AS NOT MATERIALIZED (
    SELECT
        is_landed, document_id, entry_no, fetched_at, date, station_text,
        name, address, town, zip_code, schedule,
        upper(COLUMNS('^(road_side|restriction|sender)$')),
        try_cast(regexp_extract(
            COLUMNS('^(station|region|province|municipality)_id$'), '^[+-]?[0-9]+$'
        ) AS BIGINT),
        regexp_extract(
            replace(COLUMNS('itude$|^(gasoline|diesel|bio|perc|lpg|cng|lng|hydrogen)'), ',', '.'),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
        )
    FROM trimmed_rows
),
typed_rows AS NOT MATERIALIZED (
    SELECT
        is_landed, document_id, entry_no, fetched_at, station_text, station_id, date,
        date_trunc('month', date)::DATE AS month,
        struct_pack(
            municipality_id, province_id, region_id, town, address,
            longitude := try_cast(longitude AS DOUBLE), latitude := try_cast(latitude AS DOUBLE),
            road_side, name, restriction, sender, schedule, zip_code
        ) AS attributes,
        try_cast(
            struct_pack(*COLUMNS('^(gasoline|diesel|bio|perc|lpg|cng|lng|hydrogen)'))
            AS STRUCT(
                gasoline_95e5 DECIMAL(38, 9), gasoline_95e10 DECIMAL(38, 9),
                gasoline_95e5_premium DECIMAL(38, 9), gasoline_98e5 DECIMAL(38, 9),
                gasoline_98e10 DECIMAL(38, 9), diesel_a DECIMAL(38, 9), diesel_b DECIMAL(38, 9),
                diesel_premium DECIMAL(38, 9), bioetanol DECIMAL(38, 9), biodiesel DECIMAL(38, 9),
                perc_bioetanol DECIMAL(38, 9), perc_methyl_ester DECIMAL(38, 9),
                lpg DECIMAL(38, 9), cng DECIMAL(38, 9), lng DECIMAL(38, 9), hydrogen DECIMAL(38, 9)
            )
        ) AS measures
    FROM readable_rows
),
loaded AS (SELECT *, unnest(attributes) FROM typed_rows WHERE NOT is_landed),
landed AS (SELECT *, unnest(attributes) FROM typed_rows WHERE is_landed),
identified AS (FROM loaded WHERE station_id IS NOT NULL),

-- Prices.
fact AS (
    SELECT date, station_id, min(measures) AS measures
    FROM loaded
    GROUP BY date, station_id, station_text
),
price_vectors AS (SELECT station_id, measures, min(date) AS date FROM fact GROUP BY ALL),
station_days AS (
    SELECT station_id, date, month, min(measures) AS measures FROM identified GROUP BY ALL
),
measure_cells AS (
    FROM (SELECT station_id, date, month, unnest(measures) FROM loaded)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (station_id, date, month))))
),
fuel_prices AS (
    SELECT station_id, date, month, measure AS fuel, min(value) AS price
    FROM measure_cells
    WHERE station_id IS NOT NULL AND value > 0 AND measure NOT LIKE 'perc%'
    GROUP BY ALL
),
diesel_prices AS (FROM fuel_prices WHERE fuel = 'diesel_a'),
price_steps AS (
    SELECT
        station_id, fuel, date,
        lag(date) OVER series AS previous_date,
        lag(price) OVER series AS old_price,
        price AS new_price
    FROM fuel_prices
    WINDOW series AS (PARTITION BY station_id, fuel ORDER BY date)
),
refetched_dates AS (SELECT date FROM loaded INTERSECT SELECT date FROM landed),
audited_rows AS (
    SELECT
        date, station_id, measures,
        CASE
            WHEN bool_and(is_landed) THEN 'only_refetched'
            WHEN bool_or(is_landed) THEN 'both'
            ELSE 'only_loaded'
        END AS status
    FROM typed_rows
    SEMI JOIN refetched_dates USING (date)
    GROUP BY date, station_id, measures
),

-- Geography lists: as stored, as they would be after a reload, and both typed.
stored_lists AS (
    SELECT 'regions' AS list_name, id, NULL::VARCHAR AS parent_id, name FROM raw_regions
    UNION ALL SELECT 'provinces', id, region_id, name FROM raw_provinces
    UNION ALL SELECT 'municipalities', id, province_id, name FROM raw_municipalities
),
list_headers(list_name, id_header, parent_header, name_header) AS (VALUES
    ('regions', 'IDCCAA', NULL, 'CCAA'),
    ('provinces', 'IDPovincia', 'IDCCAA', 'Provincia'),
    ('municipalities', 'IDMunicipio', 'IDProvincia', 'Municipio')
),
latest_payloads AS (
    SELECT list_name, arg_max(places, (fetched_at, payload_id)) AS places
    FROM (SELECT *, json_extract(try_cast(body AS JSON), '$[*]') AS places FROM lookup_payloads)
    WHERE list_distinct([json_type(place) FOR place IN places]) = ['OBJECT']
    GROUP BY list_name
),
reloaded_lists AS (
    SELECT CASE WHEN regexp_matches(COLUMNS(*), '[^\pZ\t-\r\x85]') THEN COLUMNS(*) END
    FROM (
        SELECT
            list_name,
            place ->> id_header AS id,
            place ->> parent_header AS parent_id,
            place ->> name_header AS name
        FROM (SELECT list_name, unnest(places) AS place FROM latest_payloads)
        JOIN list_headers USING (list_name)
    )
    UNION ALL FROM stored_lists ANTI JOIN latest_payloads USING (list_name)
),
typed_lists AS NOT MATERIALIZED (
    SELECT
        state, list_name,
        try_cast(regexp_extract(COLUMNS('id$'), '^[+-]?[0-9]+$') AS BIGINT),
        name
    FROM (
        SELECT regexp_replace(COLUMNS(*), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        FROM (
            SELECT 'stored' AS state, * FROM stored_lists
            UNION ALL SELECT 'reloaded', * FROM reloaded_lists
        )
    )
),
lists AS (SELECT * EXCLUDE (state) FROM typed_lists WHERE state = 'stored'),
levels(list_name, level, id_column) AS (VALUES
    ('regions', 'region', 'region_id'),
    ('provinces', 'province', 'province_id'),
    ('municipalities', 'municipality', 'municipality_id')
),
-- The values that a coded column or a place id may take.
allowed(column_name, value) AS (
    SELECT 'road_side', unnest(['D', 'I', 'N'])
    UNION SELECT 'restriction', unnest(['P', 'A', 'R'])
    UNION SELECT 'sender', unnest(['DM', 'OM'])
    UNION SELECT id_column, id::VARCHAR FROM lists JOIN levels USING (list_name)
),
place_names AS (SELECT list_name, id, min(name) AS name FROM lists GROUP BY ALL),
region_names(region_id, region_name) AS (
    SELECT id, name FROM place_names WHERE list_name = 'regions'
),
province_names(province_id, province_name) AS (
    SELECT id, name FROM place_names WHERE list_name = 'provinces'
),
municipality_names(municipality_id, municipality_name) AS (
    SELECT id, name FROM place_names WHERE list_name = 'municipalities'
),

-- Stations. Every row gets the columns that the dimension would have if it were the chosen one.
described_rows AS NOT MATERIALIZED (
    SELECT
        is_landed, document_id, entry_no, fetched_at, station_id, date, month, attributes,
        struct_pack(
            name, address, town, zip_code, longitude, latitude, road_side, restriction, sender,
            schedule, region_id, province_id, municipality_id,
            municipality_name, province_name, region_name
        ) AS station
    FROM (SELECT *, unnest(attributes) FROM typed_rows)
    LEFT JOIN region_names USING (region_id)
    LEFT JOIN province_names USING (province_id)
    LEFT JOIN municipality_names USING (municipality_id)
),
dimension AS (
    SELECT station_id, arg_min(station, (date, attributes)) AS station
    FROM described_rows
    WHERE NOT is_landed
    GROUP BY station_id
),
station_places AS (
    SELECT
        station_id,
        arg_min(COLUMNS('^(region|province|municipality)_id$'),
            (-epoch(date), COLUMNS('^(region|province|municipality)_id$')))
    FROM identified
    GROUP BY station_id
),
placed_rows AS (
    FROM identified
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),
positions AS (
    SELECT DISTINCT ON (station_id) station_id, latitude, longitude
    FROM placed_rows
    ORDER BY station_id, date DESC, latitude, longitude
),
-- Every ordered pair of stations whose latitudes do not already put them over 5 km apart.
distances AS (
    SELECT
        a.station_id,
        b.station_id AS other_id,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
        ))) AS distance_km
    FROM positions AS a
    JOIN positions AS b ON b.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05
    WHERE a.station_id <> b.station_id
)
