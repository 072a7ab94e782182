SELECT date, station_id, unnest(measures), status FROM audited_rows
