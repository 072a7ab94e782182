WITH latest AS (
    SELECT DISTINCT ON (station_id, month) month, municipality_id, upper(name) AS brand
    FROM identified
    WHERE municipality_id IS NOT NULL AND name <> ''
    ORDER BY station_id, month, date DESC, municipality_id, brand
),
shares AS (
    SELECT *, count(*) AS n, n / sum(n) OVER (PARTITION BY month, municipality_id) AS share
    FROM latest
    GROUP BY month, municipality_id, brand
)
SELECT
    month, municipality_id,
    sum(n)::BIGINT AS n_stations,
    count(*) AS n_brands,
    sum(share * share) AS hhi,
    first(brand ORDER BY n DESC, brand) AS top_brand,
    max(share) AS top_share
FROM shares
GROUP BY ALL
