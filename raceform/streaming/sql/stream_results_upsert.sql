SELECT sked_id, driver_id, row_id, race_date, driver, team, make, car_number,
       start_pos, finish_pos, pts, status,
       count(*) OVER versions AS n_versions, min(loaded_at) OVER versions AS first_loaded_at
FROM race_results
WINDOW versions AS (PARTITION BY sked_id, driver_id)
QUALIFY row_id = max(row_id) OVER versions
