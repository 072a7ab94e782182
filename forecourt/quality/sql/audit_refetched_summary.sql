SELECT status, count(date) AS n_rows, n_rows / greatest(sum(n_rows) OVER (), 1) AS share
FROM (VALUES ('both'), ('only_loaded'), ('only_refetched')) AS statuses(status)
LEFT JOIN audited_rows USING (status)
GROUP BY status
