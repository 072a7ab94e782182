SELECT
    month,
    count(*) AS n_station_days,
    count(*) FILTER (measures IS DISTINCT FROM previous_measures) AS n_run_starts,
    count(*) FILTER (date = first_seen) AS n_first_seen,
    n_run_starts - n_first_seen AS n_returns,
    n_run_starts / n_station_days AS kept_share
FROM (
    SELECT
        *,
        lag(measures) OVER (PARTITION BY station_id ORDER BY date) AS previous_measures,
        min(date) OVER (PARTITION BY station_id, measures) AS first_seen
    FROM station_days
)
GROUP BY month
