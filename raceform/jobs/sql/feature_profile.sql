-- with: featurize_prequal
SELECT season, feature_name, count(x) AS n_values, avg((x IS NULL)::INT) AS missing_share,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value,
       CASE WHEN least(regr_sxx(target_finish, x), regr_syy(target_finish, x)) > 1e-18
            THEN corr(target_finish, x) END AS finish_corr
FROM featurize_prequal
UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS('^(start_pos|drv_)')))
GROUP BY season, feature_name
