SELECT DISTINCT update_id, flight_id, received_at, lower(trim(change_kind)) AS kind FROM flight_updates
