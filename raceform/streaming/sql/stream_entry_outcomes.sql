SELECT e.row_id AS entry_row_id, r.row_id AS result_row_id, sked_id, driver_id,
       e.loaded_at AS entered_at, r.loaded_at AS result_at, finish_pos, status,
       coalesce(e.car_number = r.car_number, false) AS same_car
FROM race_entries e JOIN race_results r USING (sked_id, driver_id)
WHERE r.loaded_at BETWEEN e.loaded_at AND e.loaded_at + INTERVAL 1440 HOURS
