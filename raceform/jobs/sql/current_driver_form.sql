-- with: current_results
WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id
                  ORDER BY day DESC, season_race_num DESC, season DESC, sked_id DESC) AS age
    FROM current_results WHERE driver_id IS NOT NULL AND day IS NOT NULL)
SELECT driver_id, count(*) AS n_races, arg_min(sked_id, age) AS last_sked_id,
       max(day) AS last_race_date,
       avg(target_finish) FILTER (age <= 5) AS drv_finish_mean_5,
       stddev_samp(target_finish) FILTER (age <= 5) AS drv_finish_std_5,
       avg(target_top10) FILTER (age <= 5) AS drv_top10_rate_5,
       avg(target_dnf) FILTER (age <= 5) AS drv_dnf_rate_5,
       avg(target_finish) FILTER (age <= 10) AS drv_finish_mean_10,
       stddev_samp(target_finish) FILTER (age <= 10) AS drv_finish_std_10,
       avg(target_top10) FILTER (age <= 10) AS drv_top10_rate_10,
       avg(target_dnf) FILTER (age <= 10) AS drv_dnf_rate_10,
       avg(target_finish) FILTER (age <= 20) AS drv_finish_mean_20,
       stddev_samp(target_finish) FILTER (age <= 20) AS drv_finish_std_20,
       avg(target_top10) FILTER (age <= 20) AS drv_top10_rate_20,
       avg(target_dnf) FILTER (age <= 20) AS drv_dnf_rate_20
FROM aged GROUP BY driver_id
