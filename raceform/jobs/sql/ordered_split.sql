-- with: current_results
SELECT sked_id, driver_id, day AS race_date,
       row_number() OVER (ORDER BY day, season, season_race_num, driver_id, sked_id) AS row_pos,
       CASE WHEN row_pos <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split_name
FROM current_results WHERE finish_pos IS NOT NULL
