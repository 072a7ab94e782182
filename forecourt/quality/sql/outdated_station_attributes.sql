SELECT station_id, attribute, as_of
FROM (
    SELECT
        station_id,
        to_json(arg_min(attributes, (date, attributes))) AS earliest,
        to_json(arg_min(attributes, (-epoch(date), attributes))) AS latest,
        unnest(json_keys(earliest)) AS attribute,
        max(date) AS as_of
    FROM identified
    GROUP BY station_id
)
WHERE (earliest ->> attribute) IS DISTINCT FROM (latest ->> attribute)
