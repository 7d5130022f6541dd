-- with: build_master
WITH cars AS (
SELECT *,
       CASE WHEN regexp_full_match(race_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(race_date AS DATE) END AS day,
       finish_pos AS target_finish,
       coalesce(finish_pos <= 10, false)::INT AS target_top10,
       coalesce(finish_pos <= 5, false)::INT AS target_top5,
       coalesce(finish_pos = 1, false)::INT AS target_win,
       coalesce(regexp_matches(lower(status), 'dnf|accident|engine'), false)::INT AS target_dnf
FROM build_master)
SELECT sked_id, series_id, season, season_race_num, day AS race_date,
       driver_id, driver, team, make, start_pos, qual_speed,
       target_finish, target_top10, target_top5, target_win, target_dnf,
       avg(target_finish) OVER past_5 AS drv_finish_mean_5,
       stddev_samp(target_finish) OVER past_5 AS drv_finish_std_5,
       avg(target_top10) OVER past_5 AS drv_top10_rate_5,
       avg(target_dnf) OVER past_5 AS drv_dnf_rate_5,
       avg(target_finish) OVER past_10 AS drv_finish_mean_10,
       stddev_samp(target_finish) OVER past_10 AS drv_finish_std_10,
       avg(target_top10) OVER past_10 AS drv_top10_rate_10,
       avg(target_dnf) OVER past_10 AS drv_dnf_rate_10,
       avg(target_finish) OVER past_20 AS drv_finish_mean_20,
       stddev_samp(target_finish) OVER past_20 AS drv_finish_std_20,
       avg(target_top10) OVER past_20 AS drv_top10_rate_20,
       avg(target_dnf) OVER past_20 AS drv_dnf_rate_20,
       avg(start_pos) OVER past_10 AS drv_start_mean_10,
       avg(qual_speed) OVER past_10 AS drv_qual_speed_mean_10,
       CASE WHEN start_pos > 40 THEN NULL WHEN start_pos > 24 THEN 'back'
            WHEN start_pos > 12 THEN 'mid' WHEN start_pos > 5 THEN 'upper_mid'
            WHEN start_pos > 0 THEN 'front' END AS start_bucket
FROM cars
-- A row without a driver id is a history of its own.
WINDOW history AS (PARTITION BY driver_id, CASE WHEN driver_id IS NULL THEN sked_id END
                   ORDER BY day, season_race_num, season, sked_id),
       past_5 AS (history ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       past_10 AS (history ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
       past_20 AS (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
