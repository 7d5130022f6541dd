-- with: current_results
SELECT season, count(*) AS n_rows, count(DISTINCT sked_id) AS n_races,
       count(DISTINCT driver_id) AS n_drivers,
       count(*) FILTER (loaded_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00') AS n_second,
       sum(pts) AS total_pts, max(row_id) AS last_row_id
FROM current_results GROUP BY season
