WITH cur AS (
  SELECT * FROM table_sessions QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1
)
SELECT restaurant_id, max(created_at) AS last_session_at, count(*) AS session_rows FROM cur GROUP BY restaurant_id
