-- with: dated_results current_results
WITH loaded AS (
    SELECT sked_id, count(*) AS n_rows, count(*) - count(DISTINCT [driver_id]) AS n_duplicates,
           count(*) - count(day) AS n_bad_dates, count(DISTINCT day) AS n_dates
    FROM dated_results GROUP BY sked_id),
in_force AS (
    SELECT sked_id, count(*) - count(finish_pos) AS n_no_finish,
           count(*) FILTER (finish_pos = 1) AS n_winners,
           count(finish_pos) - count(DISTINCT finish_pos) AS n_shared_places
    FROM current_results GROUP BY sked_id)
SELECT * FROM loaded JOIN in_force USING (sked_id)
