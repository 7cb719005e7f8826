WITH ft AS {{feature_table}}, s AS {{iqr_summary}}
SELECT restaurant_id, fantasy_name, survival_days, is_deleted,
  CASE WHEN survival_days < s.lower_fence THEN 'low' ELSE 'high' END AS side
FROM ft, s
WHERE survival_days IS NOT NULL AND (survival_days < s.lower_fence OR survival_days > s.upper_fence)
