-- with: current_results listed_dates
WITH history AS (
    SELECT sked_id, driver_id, race_date, true_date,
           row_number() OVER (PARTITION BY driver_id
                              ORDER BY day, season_race_num, season, sked_id) AS nth
    FROM current_results LEFT JOIN listed_dates USING (sked_id) WHERE driver_id IS NOT NULL)
SELECT r.sked_id, r.driver_id, r.race_date AS stored_date, r.true_date, count(*)::INT AS n_leaks,
       max(e.true_date - r.true_date)::INT AS max_days_ahead
FROM history r
JOIN history e ON e.driver_id = r.driver_id AND e.nth BETWEEN r.nth - 20 AND r.nth - 1
WHERE e.true_date > r.true_date
GROUP BY ALL
