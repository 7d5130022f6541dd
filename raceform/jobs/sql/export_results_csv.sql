SELECT row_id,
       row_number() OVER (ORDER BY nullif(race_date, ''), season, season_race_num,
                                   nullif(driver_id, ''), row_id) AS file_pos,
       sked_id, series_id, season, season_race_num,
       nullif(COLUMNS('^(race_.*|track.*|driver|team|make|car_number)$'), ''),
       start_pos, finish_pos, pts, laps, led,
       nullif(COLUMNS('^(status|source_name)$'), ''),
       source_rank,
       nullif(COLUMNS('^(source_url|driver_id)$'), ''),
       loaded_at
FROM race_results
