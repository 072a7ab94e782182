SELECT
    station_id,
    count(*) AS n_days,
    avg(petrol) AS mean_petrol,
    avg(diesel) AS mean_diesel,
    CASE WHEN count(DISTINCT petrol) > 1 AND count(DISTINCT diesel) > 1
        THEN if(abs(corr(petrol, diesel)) <= 1e-9, 0, corr(petrol, diesel))
    END AS correlation
FROM (SELECT station_id, date, price::DOUBLE AS diesel FROM diesel_prices)
JOIN (
    SELECT station_id, date, price::DOUBLE AS petrol FROM fuel_prices WHERE fuel = 'gasoline_95e5'
) USING (station_id, date)
GROUP BY station_id
HAVING n_days >= 30
