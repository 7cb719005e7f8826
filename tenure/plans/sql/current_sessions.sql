-- Latest delivered version of every table session.
SELECT id, restaurant_id, created_at, total_service_price, synced_at
FROM table_sessions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1
