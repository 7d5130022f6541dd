-- with: current_results current_qualifying
WITH gaps AS (
    SELECT sked_id, driver_id,
           100 * (1 - qual_speed / max(qual_speed) OVER (PARTITION BY sked_id)) AS pole_gap
    FROM current_qualifying WHERE qual_speed > 0)
SELECT sked_id, driver_id, pole_gap, count(pole_gap) OVER past AS n_timed_10,
       avg(pole_gap) OVER past AS pole_gap_mean_10
FROM current_results LEFT JOIN gaps USING (sked_id, driver_id)
WHERE driver_id IS NOT NULL
WINDOW past AS (PARTITION BY driver_id ORDER BY day, season_race_num, season, sked_id
                ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
