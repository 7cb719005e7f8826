WITH kept AS (
  SELECT id, created_at, CASE WHEN deleted_at IS NULL THEN 'customer' ELSE 'cancelled' END AS outcome,
    coalesce(deleted_at, TIMESTAMP '2024-07-01') AS a
  FROM restaurants
  WHERE id NOT IN (SELECT restaurant_id FROM excluded_restaurants)
    AND created_at IS NOT NULL AND (deleted_at IS NULL OR deleted_at >= created_at)
), grid AS (
  SELECT outcome, CAST(week AS INTEGER) AS week
  FROM (VALUES ('cancelled'), ('customer')) o(outcome), generate_series(1, 30) w(week)
), counted AS (
  SELECT g.outcome, g.week, k.id, k.a - to_days(7 * g.week) AS since, k.a - to_days(7 * (g.week - 1)) AS until
  FROM grid g JOIN kept k ON k.outcome = g.outcome AND k.created_at <= k.a - to_days(7 * g.week)
), paid AS (
  SELECT * FROM {{current_sessions}} WHERE total_service_price > 0
)
SELECT g.outcome, g.week, count(DISTINCT c.id) AS restaurants, count(DISTINCT p.restaurant_id) AS trading,
  count(p.id) AS sessions, CAST(coalesce(sum(p.total_service_price), 0) AS DECIMAL(28,2)) AS revenue
FROM grid g
LEFT JOIN counted c ON c.outcome = g.outcome AND c.week = g.week
LEFT JOIN paid p ON p.restaurant_id = c.id AND p.created_at >= c.since AND p.created_at < c.until
GROUP BY g.outcome, g.week
