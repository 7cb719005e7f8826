WITH p AS (
  SELECT id AS restaurant_id,
    (epoch_us(coalesce(deleted_at, TIMESTAMP '2024-07-01 00:00:00')) - epoch_us(created_at)) / 86400000000.0 AS survival_days
  FROM restaurants
)
SELECT restaurant_id, survival_days,
  row_number() OVER (ORDER BY survival_days DESC NULLS FIRST, restaurant_id ASC) AS lifetime_rank
FROM p
