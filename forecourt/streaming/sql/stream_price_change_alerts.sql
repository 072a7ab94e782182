-- Compared in whole billionths: the move is at least a fiftieth of the old price, rounded up.
SELECT station_id, date, previous_date, old_price, new_price
FROM price_steps
WHERE fuel = 'diesel_a'
    AND replace(abs(new_price - old_price)::VARCHAR, '.', '')::HUGEINT
        >= (replace(old_price::VARCHAR, '.', '')::HUGEINT + 49) // 50
