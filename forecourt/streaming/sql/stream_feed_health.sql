SELECT
    date_trunc('hour', utc_time) AS hour_start,
    count(*) AS n_documents,
    count(*) FILTER (is_broken) AS n_broken,
    count(*) FILTER (NOT is_broken AND len(entry_list) = 0) AS n_empty,
    sum(len(entry_list))::BIGINT AS n_entries,
    count(*) FILTER (date < utc_time::DATE) AS n_late,
    greatest(max(utc_time::DATE - date), 0) AS max_days_late
FROM (SELECT *, make_timestamp(epoch_us(fetched_at)) AS utc_time FROM landed_documents)
GROUP BY hour_start
