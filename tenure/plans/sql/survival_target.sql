WITH ft AS {{feature_table}}
SELECT restaurant_id, is_deleted = 1 AS event, survival_days AS time
FROM ft
WHERE survival_days IS NOT NULL AND survival_days >= 0 AND is_deleted IS NOT NULL
