-- with: dated_results
WITH counting AS (
    SELECT * FROM dated_results WHERE driver_id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY sked_id, driver_id)),
aged AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id
                  ORDER BY day DESC, season_race_num DESC, season DESC, sked_id DESC) AS age
    FROM counting)
SELECT driver_id, count(*)::INT AS n_recent, arg_min(sked_id, age) AS last_sked_id,
       max(day) AS last_race_date, avg(finish_pos) AS drv_finish_mean_10,
       stddev_samp(finish_pos) AS drv_finish_std_10, avg(target_top10) AS drv_top10_rate_10,
       avg(target_dnf) AS drv_dnf_rate_10
FROM aged WHERE age <= 10 GROUP BY driver_id
