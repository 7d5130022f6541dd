SELECT * FROM race_qualifying
QUALIFY row_id = max(row_id) OVER (PARTITION BY sked_id, driver_id)
