-- Revenue and paid-session counts in the three closed weeks before each restaurant's last session.
WITH cur AS (
  SELECT * FROM table_sessions QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1
), known AS (
  SELECT * FROM cur WHERE restaurant_id IN (SELECT id FROM restaurants)
), anchor AS (
  SELECT restaurant_id, max(created_at) AS a FROM known GROUP BY restaurant_id
), weeks AS (
  SELECT k.restaurant_id,
    coalesce(sum(CASE WHEN k.created_at BETWEEN a.a - INTERVAL 3 HOUR - INTERVAL 7 DAY AND a.a - INTERVAL 3 HOUR THEN k.total_service_price END), 0)::DOUBLE AS revenue_w0,
    coalesce(sum(CASE WHEN k.created_at BETWEEN a.a - INTERVAL 3 HOUR - INTERVAL 14 DAY AND a.a - INTERVAL 3 HOUR - INTERVAL 7 DAY THEN k.total_service_price END), 0)::DOUBLE AS revenue_w1,
    coalesce(sum(CASE WHEN k.created_at BETWEEN a.a - INTERVAL 3 HOUR - INTERVAL 21 DAY AND a.a - INTERVAL 3 HOUR - INTERVAL 14 DAY THEN k.total_service_price END), 0)::DOUBLE AS revenue_w2,
    count(CASE WHEN k.created_at BETWEEN a.a - INTERVAL 3 HOUR - INTERVAL 7 DAY AND a.a - INTERVAL 3 HOUR THEN 1 END) AS sessions_w0,
    count(CASE WHEN k.created_at BETWEEN a.a - INTERVAL 3 HOUR - INTERVAL 14 DAY AND a.a - INTERVAL 3 HOUR - INTERVAL 7 DAY THEN 1 END) AS sessions_w1,
    count(CASE WHEN k.created_at BETWEEN a.a - INTERVAL 3 HOUR - INTERVAL 21 DAY AND a.a - INTERVAL 3 HOUR - INTERVAL 14 DAY THEN 1 END) AS sessions_w2
  FROM known k JOIN anchor a USING (restaurant_id)
  WHERE k.total_service_price > 0
  GROUP BY k.restaurant_id
)
SELECT restaurant_id,
  revenue_w0, revenue_w1, revenue_w2,
  (power(revenue_w0 - (revenue_w0 + revenue_w1 + revenue_w2) / 3, 2) + power(revenue_w1 - (revenue_w0 + revenue_w1 + revenue_w2) / 3, 2) + power(revenue_w2 - (revenue_w0 + revenue_w1 + revenue_w2) / 3, 2)) / 3 AS revenue_var,
  sqrt((power(revenue_w0 - (revenue_w0 + revenue_w1 + revenue_w2) / 3, 2) + power(revenue_w1 - (revenue_w0 + revenue_w1 + revenue_w2) / 3, 2) + power(revenue_w2 - (revenue_w0 + revenue_w1 + revenue_w2) / 3, 2)) / 3) AS revenue_std,
  sessions_w0, sessions_w1, sessions_w2,
  (power(sessions_w0 - (sessions_w0 + sessions_w1 + sessions_w2) / 3.0, 2) + power(sessions_w1 - (sessions_w0 + sessions_w1 + sessions_w2) / 3.0, 2) + power(sessions_w2 - (sessions_w0 + sessions_w1 + sessions_w2) / 3.0, 2)) / 3 AS sessions_var,
  sqrt((power(sessions_w0 - (sessions_w0 + sessions_w1 + sessions_w2) / 3.0, 2) + power(sessions_w1 - (sessions_w0 + sessions_w1 + sessions_w2) / 3.0, 2) + power(sessions_w2 - (sessions_w0 + sessions_w1 + sessions_w2) / 3.0, 2)) / 3) AS sessions_std
FROM weeks
