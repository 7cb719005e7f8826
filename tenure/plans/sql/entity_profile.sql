SELECT id AS restaurant_id, fantasy_name,
  CASE WHEN has_clube THEN 1 ELSE 0 END AS has_club,
  CASE WHEN has_ifood THEN 1 ELSE 0 END AS has_ifood,
  CASE WHEN is_multistore OR is_multistore_child THEN 1 ELSE 0 END AS is_multistore_related,
  CASE WHEN has_nfce THEN 1 ELSE 0 END AS has_fiscal,
  CASE WHEN only_delivery THEN 1 ELSE 0 END AS only_delivery,
  CASE WHEN has_stone_pos THEN 1 ELSE 0 END AS has_stone,
  sessions_count, mrr, created_at, deleted_at,
  (epoch_us(coalesce(deleted_at, TIMESTAMP '2024-07-01 00:00:00')) - epoch_us(created_at)) / 86400000000.0 AS survival_days,
  CASE WHEN deleted_at IS NOT NULL THEN 1 ELSE 0 END AS is_deleted
FROM restaurants
