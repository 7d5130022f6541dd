-- with: featurize_prequal
WITH asked AS (
    SELECT DISTINCT *, series_id || '/' || season || '/' || season_race_num AS race
    FROM matchup_requests),
drivers AS (
    SELECT *, series_id || '/' || season || '/' || season_race_num AS race FROM featurize_prequal
    QUALIFY row_number() OVER (PARTITION BY series_id, season, season_race_num, lower(driver)
                               ORDER BY race_date, driver_id, sked_id) = 1),
found AS (
SELECT request_id, a.driver_id AS driver_a_id, b.driver_id AS driver_b_id,
       coalesce(a.team = b.team, false)::INT AS same_team_flag,
       coalesce(a.make = b.make, false)::INT AS same_make_flag,
       a.drv_finish_mean_5 - b.drv_finish_mean_5 AS diff_drv_finish_mean_5,
       a.drv_finish_std_5 - b.drv_finish_std_5 AS diff_drv_finish_std_5,
       a.drv_top10_rate_5 - b.drv_top10_rate_5 AS diff_drv_top10_rate_5,
       a.drv_dnf_rate_5 - b.drv_dnf_rate_5 AS diff_drv_dnf_rate_5,
       a.drv_finish_mean_10 - b.drv_finish_mean_10 AS diff_drv_finish_mean_10,
       a.drv_finish_std_10 - b.drv_finish_std_10 AS diff_drv_finish_std_10,
       a.drv_top10_rate_10 - b.drv_top10_rate_10 AS diff_drv_top10_rate_10,
       a.drv_dnf_rate_10 - b.drv_dnf_rate_10 AS diff_drv_dnf_rate_10,
       a.drv_finish_mean_20 - b.drv_finish_mean_20 AS diff_drv_finish_mean_20,
       a.drv_finish_std_20 - b.drv_finish_std_20 AS diff_drv_finish_std_20,
       a.drv_top10_rate_20 - b.drv_top10_rate_20 AS diff_drv_top10_rate_20,
       a.drv_dnf_rate_20 - b.drv_dnf_rate_20 AS diff_drv_dnf_rate_20
FROM asked
JOIN drivers a ON a.race = asked.race AND lower(a.driver) = lower(driver_a)
JOIN drivers b ON b.race = asked.race AND lower(b.driver) = lower(driver_b))
SELECT asked.request_id,
       CASE WHEN found.request_id IS NOT NULL THEN 'ok'
            WHEN race IN (SELECT race FROM drivers) THEN 'no_driver' ELSE 'no_race' END AS outcome,
       found.* EXCLUDE (request_id)
FROM asked LEFT JOIN found ON found.request_id = asked.request_id
