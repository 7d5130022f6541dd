-- with: current_results current_tracks
WITH classed AS (
    SELECT r.*, coalesce(length_class, 'intermediate_1p5') AS track_class
    FROM current_results r LEFT JOIN current_tracks ON track_canonical = track
    WHERE driver_id IS NOT NULL)
SELECT sked_id, driver_id, track_class, (count(*) OVER past)::INT AS n_prior,
       avg(finish_pos) OVER past AS type_finish_mean_5,
       avg(target_top10) OVER past AS type_top10_rate_5
FROM classed
WINDOW past AS (PARTITION BY driver_id, track_class ORDER BY day, season_race_num, season, sked_id
                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
