-- with: current_results
SELECT series_id, season, driver_id, count(*) AS n_races,
       coalesce(sum(pts), 0) AS total_pts, coalesce(sum(led), 0) AS laps_led,
       sum(target_win)::BIGINT AS n_wins, sum(target_top5)::BIGINT AS n_top5,
       sum(target_top10)::BIGINT AS n_top10, sum(target_dnf)::BIGINT AS n_dnf,
       avg(finish_pos) AS mean_finish,
       rank() OVER (PARTITION BY series_id, season ORDER BY total_pts DESC)::INT AS standing
FROM current_results WHERE driver_id IS NOT NULL
GROUP BY series_id, season, driver_id
