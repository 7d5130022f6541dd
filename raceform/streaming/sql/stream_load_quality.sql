-- with: dated_results
WITH loads AS (SELECT *, (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day FROM dated_results)
SELECT load_day, source_name, count(*) AS n_rows, count(*) - count(day) AS n_bad_dates,
       count(*) - count(driver_id) AS n_no_driver_id, count(*) - count(finish_pos) AS n_no_finish,
       count(*) FILTER (load_day - day > 7) AS n_late
FROM loads GROUP BY load_day, source_name
