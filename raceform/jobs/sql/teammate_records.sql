-- with: current_results
WITH cars AS (
    SELECT * FROM current_results
    WHERE finish_pos IS NOT NULL AND target_dnf = 0 AND team NOT IN ('', 'Unknown Team'))
SELECT team, a.driver_id AS driver_a_id, b.driver_id AS driver_b_id, count(*) AS n_meetings,
       count(*) FILTER (a.finish_pos < b.finish_pos) AS n_a_ahead,
       count(*) FILTER (a.finish_pos > b.finish_pos) AS n_b_ahead,
       count(*) FILTER (a.finish_pos = b.finish_pos) AS n_ties,
       avg(b.finish_pos - a.finish_pos) AS mean_finish_diff
FROM cars a JOIN cars b USING (sked_id, team)
WHERE a.driver_id < b.driver_id
GROUP BY ALL
