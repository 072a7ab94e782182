"""Market reports: price levels, price movements, brands and the station network."""
