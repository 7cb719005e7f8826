WITH cur AS (
  SELECT * FROM table_sessions QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1
)
SELECT b.id AS bill_id, b.session_id, s.restaurant_id, s.created_at AS session_created_at,
  b.total_service_price AS bill_amount, s.total_service_price AS session_amount
FROM individual_bills b JOIN cur s ON b.session_id = s.id JOIN restaurants r ON s.restaurant_id = r.id
