SELECT date, month, count(*) AS n_rows, date BETWEEN '2024-12-15' AND '2025-02-10' AS in_day_range
FROM loaded
WHERE month BETWEEN '2024-12-15' AND '2025-02-10'
GROUP BY date, month
