SELECT *, if(new_price > old_price, 'up', 'down') AS direction
FROM price_steps
WHERE new_price <> old_price
