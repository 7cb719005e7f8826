WITH cur AS (
  SELECT * FROM table_sessions QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1
), anchor AS (
  SELECT restaurant_id, max(created_at) AS a FROM cur GROUP BY restaurant_id
)
SELECT c.restaurant_id, avg(c.total_service_price::DOUBLE) AS average_table_session
FROM cur c JOIN anchor a USING (restaurant_id)
WHERE c.total_service_price >= 0 AND c.created_at BETWEEN a.a - INTERVAL 1 YEAR AND a.a
GROUP BY c.restaurant_id
