SELECT
    fuel,
    isodow(date) AS weekday,
    count(*) AS n_pairs,
    count(*) FILTER (new_price > old_price) AS n_rises,
    count(*) FILTER (new_price < old_price) AS n_cuts,
    avg((new_price - old_price)::DOUBLE) FILTER (new_price > old_price) AS mean_rise,
    avg((old_price - new_price)::DOUBLE) FILTER (new_price < old_price) AS mean_cut
FROM price_steps
WHERE date = previous_date + 1
GROUP BY ALL
