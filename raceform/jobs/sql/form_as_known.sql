-- with: dated_results
WITH versions AS (
    SELECT *, (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day
    FROM dated_results WHERE driver_id IS NOT NULL AND day IS NOT NULL),
starts AS (SELECT sked_id, driver_id, arg_max(day, row_id) AS cutoff FROM versions GROUP BY ALL),
known AS (
    SELECT driver_id, cutoff, day, season_race_num, season, sked_id, finish_pos, target_top10
    FROM (SELECT DISTINCT driver_id, cutoff FROM starts) JOIN versions USING (driver_id)
    WHERE load_day < cutoff
    QUALIFY row_id = max(row_id) OVER (PARTITION BY driver_id, cutoff, sked_id)),
aged AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id, cutoff
                  ORDER BY day DESC, season_race_num DESC, season DESC, sked_id DESC) AS age
    FROM known WHERE day < cutoff),
last_ten AS (
    SELECT s.*, age, finish_pos, target_top10
    FROM starts s
    LEFT JOIN aged a ON (a.driver_id, a.cutoff) = (s.driver_id, s.cutoff)
                    AND a.sked_id <> s.sked_id AND age <= 11
    QUALIFY row_number() OVER (PARTITION BY s.sked_id, s.driver_id ORDER BY age) <= 10)
SELECT sked_id, driver_id, cutoff AS race_date, count(age)::INT AS n_known,
       avg(finish_pos) AS known_finish_mean_10, avg(target_top10) AS known_top10_rate_10
FROM last_ten GROUP BY ALL
