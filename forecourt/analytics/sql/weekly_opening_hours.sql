WITH latest AS (
    SELECT
        station_id,
        first(upper(schedule) ORDER BY date DESC, upper(schedule)) FILTER (schedule <> '')
            AS schedule
    FROM identified
    GROUP BY station_id
),
clauses AS (
    SELECT
        schedule,
        strpos('LMXJVSD', clause[1]) - 1 AS first_day,
        strpos('LMXJVSD', split_part(clause, ': ', 1)[-1]) - 1 AS last_day,
        split_part(clause, ': ', 2) AS times,
        regexp_full_match(
            regexp_replace(clause, '([01][0-9]|2[0-3]):[0-5][0-9]', 't', 'g'),
            '[LMXJVSD](-[LMXJVSD])?: (24H|t-t( Y t-t)*)'
        ) AND (clause[2] = ':' OR first_day < last_day) AS parses
    FROM (SELECT DISTINCT schedule, unnest(string_split(schedule, '; ')) AS clause FROM latest)
    QUALIFY bool_and(parses) OVER (PARTITION BY schedule)
),
spans AS (
    SELECT
        schedule,
        unnest(generate_series(first_day, last_day)) * 1440 AS midnight,
        if(span = '24H', 0, span[1:2]::INT * 60 + span[4:5]::INT) AS opens,
        if(span = '24H', 0, span[7:8]::INT * 60 + span[10:11]::INT) AS closes
    FROM (SELECT *, unnest(string_split(times, ' Y ')) AS span FROM clauses)
),
minutes AS (
    SELECT DISTINCT
        schedule,
        (midnight + unnest(range(opens, closes + if(closes <= opens, 1440, 0)))) % 10080 AS minute
    FROM spans
)
SELECT station_id, schedule, open_minutes
FROM latest
LEFT JOIN (SELECT schedule, count(*) AS open_minutes FROM minutes GROUP BY ALL) USING (schedule)
