SELECT DISTINCT * FROM raw_gas_prices
