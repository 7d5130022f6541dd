-- with: current_results
WITH cars AS (SELECT * FROM current_results WHERE team NOT IN ('', 'Unknown Team')),
races AS (
    SELECT team, sked_id, count(*) AS n_cars,
           row_number() OVER (PARTITION BY team ORDER BY min(day), sked_id) AS nth
    FROM cars GROUP BY team, sked_id),
earlier AS (SELECT cars.*, nth FROM cars JOIN races USING (team, sked_id))
SELECT r.team, r.sked_id, n_cars, count(e.row_id) AS n_prior_cars,
       avg(finish_pos) AS team_finish_mean_10, avg(target_top10) AS team_top10_rate_10,
       avg(target_dnf) AS team_dnf_rate_10
FROM races r LEFT JOIN earlier e ON e.team = r.team AND e.nth BETWEEN r.nth - 10 AND r.nth - 1
GROUP BY ALL
