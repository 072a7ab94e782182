SELECT date, station_id, province_id, gasoline_95e5, diesel_a
FROM raw_gas_prices
WHERE restriction = 'P'
