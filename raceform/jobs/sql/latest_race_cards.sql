-- with: featurize_prequal
WITH cards AS (
    SELECT * FROM featurize_prequal WHERE driver_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY series_id ORDER BY season DESC, season_race_num DESC) = 1)
SELECT sked_id, series_id, season, season_race_num, driver_id, driver, start_pos,
       target_finish AS finish_pos, drv_finish_mean_10, drv_top10_rate_10, drv_dnf_rate_10,
       row_number() OVER (PARTITION BY series_id ORDER BY drv_finish_mean_10, driver_id, sked_id)
           ::INT AS form_rank
FROM cards
