-- with: current_results current_qualifying
SELECT series_id, season, count(*) AS n_rows, count(q.row_id) AS n_qualifying,
       count(*) FILTER (r.sked_id IN (SELECT sked_id FROM race_facts)) AS n_race_facts,
       count(*) FILTER (r.sked_id IN (SELECT sked_id FROM weather_reports)) AS n_weather,
       count(*) FILTER (track IN (SELECT track_canonical FROM track_facts)) AS n_track_facts,
       count(*) FILTER (r.start_pos IS NOT NULL AND q.start_pos IS NULL) AS n_starts_lost
FROM current_results r
LEFT JOIN current_qualifying q
       ON q.sked_id = r.sked_id AND q.driver_id IS NOT DISTINCT FROM r.driver_id
GROUP BY series_id, season
