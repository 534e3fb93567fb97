SELECT flight_id, cancelled, diverted FROM flight_records WHERE coalesce(cancelled, 0) = 0
