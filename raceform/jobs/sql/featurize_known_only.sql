-- with: current_results
WITH known AS (
    SELECT * REPLACE (CASE WHEN finish_pos IS NOT NULL THEN target_top10 END AS target_top10,
                      CASE WHEN finish_pos IS NOT NULL THEN target_top5 END AS target_top5,
                      CASE WHEN finish_pos IS NOT NULL THEN target_win END AS target_win,
                      CASE WHEN status IS NOT NULL THEN target_dnf END AS target_dnf)
    FROM current_results)
SELECT sked_id, driver_id, target_top10, target_top5, target_win, target_dnf,
       avg(target_top10) OVER past_5 AS drv_top10_rate_5,
       avg(target_dnf) OVER past_5 AS drv_dnf_rate_5,
       avg(target_top10) OVER past_10 AS drv_top10_rate_10,
       avg(target_dnf) OVER past_10 AS drv_dnf_rate_10,
       avg(target_top10) OVER past_20 AS drv_top10_rate_20,
       avg(target_dnf) OVER past_20 AS drv_dnf_rate_20
FROM known
-- A row without a driver id is a history of its own.
WINDOW history AS (PARTITION BY driver_id, CASE WHEN driver_id IS NULL THEN sked_id END
                   ORDER BY day, season_race_num, season, sked_id),
       past_5 AS (history ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       past_10 AS (history ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
       past_20 AS (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
