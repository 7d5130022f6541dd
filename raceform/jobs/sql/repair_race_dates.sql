-- with: current_results listed_dates
SELECT sked_id, driver_id, r.race_date AS stored_date, true_date::VARCHAR AS race_date,
       CASE WHEN day IS NULL THEN 'invalid'
            WHEN month(day) = 1 AND month(true_date) > 1 THEN 'placeholder'
            ELSE 'different' END AS date_repair
FROM current_results r JOIN listed_dates USING (sked_id)
WHERE true_date IS NOT NULL AND true_date IS DISTINCT FROM day
