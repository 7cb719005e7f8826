SELECT 'restaurants' AS table_name, count(*) AS row_count FROM restaurants
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'table_sessions', count(*) FROM table_sessions
UNION ALL SELECT 'individual_bills', count(*) FROM individual_bills
UNION ALL SELECT 'excluded_restaurants', count(*) FROM excluded_restaurants
