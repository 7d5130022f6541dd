-- with: current_results current_tracks current_weather
WITH labelled AS (
    SELECT r.*,
           CASE WHEN start_pos > 40 THEN 'unknown' WHEN start_pos > 24 THEN 'back'
                WHEN start_pos > 12 THEN 'mid' WHEN start_pos > 5 THEN 'upper_mid'
                WHEN start_pos > 0 THEN 'front' ELSE 'unknown' END AS bucket,
           coalesce(length_class, 'intermediate_1p5') AS class,
           CASE wx_precip_flag WHEN 1 THEN 'wet' WHEN 0 THEN 'dry' ELSE 'unknown' END AS sky
    FROM current_results r
    LEFT JOIN current_tracks ON track_canonical = track
    LEFT JOIN current_weather w ON w.sked_id = r.sked_id
    WHERE finish_pos IS NOT NULL)
SELECT coalesce(bucket, 'all') AS start_bucket, coalesce(class, 'all') AS track_class,
       coalesce(sky, 'all') AS rain, count(*) AS n_rows, avg(finish_pos) AS mean_finish,
       avg(target_win) AS win_rate, avg(target_top10) AS top10_rate, avg(target_dnf) AS dnf_rate
FROM labelled GROUP BY CUBE (bucket, class, sky) HAVING count(*) > 0
