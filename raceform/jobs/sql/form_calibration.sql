-- with: current_results
WITH labels AS (
    SELECT *, 'top10' AS target_name, target_top10 AS y FROM current_results
    UNION ALL SELECT *, 'dnf', target_dnf FROM current_results),
forecasts AS (
    SELECT target_name, y, finish_pos, sum(y) OVER past AS hits, count(*) OVER past AS n
    FROM labels WHERE driver_id IS NOT NULL
    WINDOW past AS (PARTITION BY driver_id, target_name
                    ORDER BY day, season_race_num, season, sked_id
                    ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT target_name, least(10 * hits // n, 9)::INT AS bin_no, count(*) AS n_rows,
       avg(hits / n) AS mean_forecast, avg(y) AS observed_rate, avg(pow(hits / n - y, 2)) AS brier
FROM forecasts WHERE n > 0 AND finish_pos IS NOT NULL
GROUP BY ALL
