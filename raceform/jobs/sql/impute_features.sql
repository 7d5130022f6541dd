-- with: split_features
WITH filled AS (
    SELECT sked_id, driver_id, split_name, target_finish, target_top10,
           coalesce(COLUMNS('^(start_pos|drv_)'),
                    median(COLUMNS('^(start_pos|drv_)')) FILTER (split_name = 'train') OVER ()),
           list_count(list_value(*COLUMNS('^(start_pos|drv_)'))) AS n_given
    FROM split_features)
SELECT * EXCLUDE (n_given),
       (list_count(list_value(*COLUMNS('^(start_pos|drv_)'))) - n_given)::INT AS n_filled
FROM filled
