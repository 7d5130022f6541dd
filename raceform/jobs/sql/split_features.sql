-- with: featurize_prequal ordered_split
SELECT f.*, split_name
FROM featurize_prequal f
JOIN ordered_split s ON s.sked_id = f.sked_id AND s.driver_id IS NOT DISTINCT FROM f.driver_id
