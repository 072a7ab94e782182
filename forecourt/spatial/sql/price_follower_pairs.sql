WITH moves AS (
    SELECT station_id, date, new_price > old_price AS is_rise
    FROM price_steps
    WHERE fuel = 'diesel_a' AND date = previous_date + 1 AND new_price <> old_price
)
SELECT
    leader.station_id AS leader_id,
    other_id AS follower_id,
    count(*) AS n_moves,
    count(follower.date) AS n_followed,
    n_followed / n_moves AS follow_share
FROM moves AS leader
JOIN distances USING (station_id)
LEFT JOIN moves AS follower
    ON follower.station_id = other_id
    AND follower.date = leader.date + 1
    AND follower.is_rise = leader.is_rise
WHERE distance_km <= 1
GROUP BY leader_id, follower_id
HAVING n_followed >= 5 AND follow_share >= 0.5
