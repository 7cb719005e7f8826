-- Every customer at every month's start with the features known then, one month at a time.
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', (SELECT min(created_at) FROM restaurants)) + INTERVAL 1 MONTH, TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS c
), known AS (
  SELECT m.c, s.* FROM months m JOIN table_sessions s ON s.synced_at < m.c
  QUALIFY row_number() OVER (PARTITION BY m.c, s.id ORDER BY s.synced_at DESC) = 1
), anchored AS (
  SELECT *, max(created_at) OVER (PARTITION BY c, restaurant_id) AS a FROM known
), weeks AS (
  SELECT c, restaurant_id, max(total_service_price > 0) AS any_paid,
    coalesce(sum(total_service_price) FILTER (total_service_price > 0 AND created_at BETWEEN a - INTERVAL 171 HOUR AND a - INTERVAL 3 HOUR), 0)::DOUBLE AS r0,
    coalesce(sum(total_service_price) FILTER (total_service_price > 0 AND created_at BETWEEN a - INTERVAL 339 HOUR AND a - INTERVAL 171 HOUR), 0)::DOUBLE AS r1,
    coalesce(sum(total_service_price) FILTER (total_service_price > 0 AND created_at BETWEEN a - INTERVAL 507 HOUR AND a - INTERVAL 339 HOUR), 0)::DOUBLE AS r2,
    count(*) FILTER (total_service_price > 0 AND created_at BETWEEN a - INTERVAL 171 HOUR AND a - INTERVAL 3 HOUR) AS s0,
    count(*) FILTER (total_service_price > 0 AND created_at BETWEEN a - INTERVAL 339 HOUR AND a - INTERVAL 171 HOUR) AS s1,
    count(*) FILTER (total_service_price > 0 AND created_at BETWEEN a - INTERVAL 507 HOUR AND a - INTERVAL 339 HOUR) AS s2,
    avg(total_service_price::DOUBLE) FILTER (total_service_price >= 0 AND created_at BETWEEN a - INTERVAL 1 YEAR AND a) AS ticket
  FROM anchored GROUP BY c, restaurant_id
), spread AS (
  SELECT *, list_aggregate([r0, r1, r2], 'var_pop') AS rv, list_aggregate([s0, s1, s2]::DOUBLE[], 'var_pop') AS sv FROM weeks
), logins AS (
  SELECT m.c, u.restaurant_id, count(*) AS total_users FROM months m JOIN users u ON u.created_at IS NULL OR u.created_at < m.c GROUP BY ALL
)
SELECT m.c AS cutoff, r.id AS restaurant_id,
  (epoch_us(m.c) - epoch_us(r.created_at)) / 86400000000.0 AS age_days,
  CASE WHEN has_clube THEN 1 ELSE 0 END AS has_club,
  CASE WHEN has_ifood THEN 1 ELSE 0 END AS has_ifood,
  CASE WHEN is_multistore OR is_multistore_child THEN 1 ELSE 0 END AS is_multistore_related,
  CASE WHEN has_nfce THEN 1 ELSE 0 END AS has_fiscal,
  CASE WHEN only_delivery THEN 1 ELSE 0 END AS only_delivery,
  r.mrr, l.total_users,
  CASE WHEN any_paid THEN r0 END AS revenue_w0, CASE WHEN any_paid THEN r1 END AS revenue_w1, CASE WHEN any_paid THEN r2 END AS revenue_w2,
  CASE WHEN any_paid THEN rv END AS revenue_var, CASE WHEN any_paid THEN sqrt(rv) END AS revenue_std,
  CASE WHEN any_paid THEN s0 END AS sessions_w0, CASE WHEN any_paid THEN s1 END AS sessions_w1, CASE WHEN any_paid THEN s2 END AS sessions_w2,
  CASE WHEN any_paid THEN sv END AS sessions_var, CASE WHEN any_paid THEN sqrt(sv) END AS sessions_std,
  s.ticket AS average_table_session,
  r.deleted_at IS NOT NULL AS event,
  (epoch_us(coalesce(r.deleted_at, TIMESTAMP '2024-07-01')) - epoch_us(m.c)) / 86400000000.0 AS time
FROM months m
JOIN restaurants r ON r.created_at < m.c AND (r.deleted_at IS NULL OR r.deleted_at >= m.c)
JOIN logins l ON l.c = m.c AND l.restaurant_id = r.id
LEFT JOIN spread s ON s.c = m.c AND s.restaurant_id = r.id
WHERE r.id NOT IN (SELECT restaurant_id FROM excluded_restaurants)
