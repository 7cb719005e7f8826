SELECT restaurant_id, count(*) AS total_users FROM users GROUP BY restaurant_id
