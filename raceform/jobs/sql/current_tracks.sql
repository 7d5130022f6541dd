SELECT *,
       CASE WHEN track_length_mi >= 2 THEN 'superspeedway'
            WHEN track_length_mi < 1 THEN 'short_flat'
            WHEN track_length_mi < 1.05 THEN 'flat_1mile' END AS length_class
FROM track_facts
QUALIFY row_id = max(row_id) OVER (PARTITION BY track_canonical)
