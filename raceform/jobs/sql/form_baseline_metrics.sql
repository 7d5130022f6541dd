-- with: featurize_prequal
WITH labelled AS (SELECT * FROM featurize_prequal WHERE target_finish IS NOT NULL),
forecasts AS (
    SELECT season, 'top10' AS target_name, target_top10 AS y, drv_top10_rate_10 AS p FROM labelled
    UNION ALL SELECT season, 'dnf', target_dnf, drv_dnf_rate_10 FROM labelled),
ranked AS (
    SELECT *, least(greatest(p, pow(2, -52)), 1 - pow(2, -52)) AS clipped,
           rank() OVER (PARTITION BY season, target_name ORDER BY p)
               + (count(*) OVER (PARTITION BY season, target_name, p) - 1) / 2 AS mid_rank
    FROM forecasts WHERE p IS NOT NULL)
SELECT season, 'finish' AS target_name, count(*) AS n_rows,
       avg(abs(target_finish - drv_finish_mean_10)) AS mae
FROM labelled WHERE drv_finish_mean_10 IS NOT NULL GROUP BY season
UNION ALL BY NAME
SELECT season, target_name, count(*) AS n_rows,
       CASE WHEN min(y) < max(y)
            THEN (avg(mid_rank) FILTER (y = 1) - (sum(y) + 1) / 2) / sum(1 - y) END AS auc,
       CASE WHEN min(y) < max(y) THEN avg((p - y) * (p - y)) END AS brier,
       CASE WHEN min(y) < max(y) THEN -avg(ln(if(y = 1, clipped, 1 - clipped))) END AS log_loss
FROM ranked GROUP BY season, target_name
