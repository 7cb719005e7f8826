WITH cur AS (
  SELECT * FROM table_sessions QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1
)
SELECT s.restaurant_id, sum(b.total_service_price)::DECIMAL(28,2) AS bill_revenue, count(*) AS bill_count
FROM individual_bills b
JOIN cur s ON b.session_id = s.id
JOIN restaurants r ON s.restaurant_id = r.id
WHERE s.created_at BETWEEN TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 30 DAY AND TIMESTAMP '2024-07-01 00:00:00'
  AND r.deleted_at IS NULL
GROUP BY s.restaurant_id
