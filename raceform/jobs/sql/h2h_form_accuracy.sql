-- with: featurize_prequal
WITH cars AS (
    SELECT sked_id, target_finish AS finish, drv_finish_mean_10 AS form
    FROM featurize_prequal WHERE target_dnf = 0 AND drv_finish_mean_10 IS NOT NULL)
SELECT sked_id, count(*) AS n_pairs,
       count(*) FILTER (ahead.form < behind.form) AS n_right,
       count(*) FILTER (ahead.form > behind.form) AS n_wrong,
       count(*) FILTER (ahead.form = behind.form) AS n_tied,
       (n_right + n_tied / 2) / n_pairs AS accuracy
FROM cars ahead JOIN cars behind USING (sked_id)
WHERE ahead.finish < behind.finish
GROUP BY sked_id
