-- with: dated_results
SELECT * FROM dated_results
QUALIFY row_id = max(row_id) OVER (PARTITION BY sked_id, driver_id)
