SELECT 'users.restaurant_id' AS reference,
  count(restaurant_id) AS checked,
  count(CASE WHEN restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT id FROM restaurants) THEN 1 END) AS missing,
  count(*) - count(restaurant_id) AS null_refs
FROM users
UNION ALL
SELECT 'table_sessions.restaurant_id', count(restaurant_id),
  count(CASE WHEN restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT id FROM restaurants) THEN 1 END),
  count(*) - count(restaurant_id)
FROM table_sessions
UNION ALL
SELECT 'individual_bills.session_id', count(session_id),
  count(CASE WHEN session_id IS NOT NULL AND session_id NOT IN (SELECT id FROM table_sessions) THEN 1 END),
  count(*) - count(session_id)
FROM individual_bills
UNION ALL
SELECT 'excluded_restaurants.restaurant_id', count(restaurant_id),
  count(CASE WHEN restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT id FROM restaurants) THEN 1 END),
  count(*) - count(restaurant_id)
FROM excluded_restaurants
