-- with: dated_results featurize_prequal
WITH first_load AS (
    SELECT * FROM dated_results WHERE loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY sked_id, driver_id)),
first_features AS (
SELECT sked_id, driver_id, day, target_finish, target_dnf,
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
       avg(target_dnf) OVER past_20 AS drv_dnf_rate_20
FROM first_load
-- A row without a driver id is a history of its own.
WINDOW history AS (PARTITION BY driver_id, CASE WHEN driver_id IS NULL THEN sked_id END
                   ORDER BY day, season_race_num, season, sked_id),
       past_5 AS (history ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       past_10 AS (history ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
       past_20 AS (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)),
o AS (SELECT *, list_value(target_finish, target_dnf, *COLUMNS('^drv_')) AS numbers
      FROM first_features),
n AS (SELECT *, list_value(target_finish, target_dnf, *COLUMNS('^drv_')) AS numbers
      FROM featurize_prequal),
changed AS (
    SELECT n.*, CASE WHEN o.sked_id IS NULL THEN 'insert' ELSE 'update' END AS change_kind
    FROM n LEFT JOIN o ON o.sked_id = n.sked_id AND o.driver_id IS NOT DISTINCT FROM n.driver_id
    WHERE o.sked_id IS NULL OR o.day IS DISTINCT FROM n.race_date
       OR list_bool_or([coalesce(abs(p[1] - p[2]) > 1e-6, p[1] IS DISTINCT FROM p[2])
                        FOR p IN list_zip(o.numbers, n.numbers)]))
SELECT sked_id, driver_id, change_kind, race_date, target_finish, target_dnf, COLUMNS('^drv_')
FROM changed
