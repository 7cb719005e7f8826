WITH kept AS (
  SELECT * FROM restaurants
  WHERE id NOT IN (SELECT restaurant_id FROM excluded_restaurants)
    AND created_at IS NOT NULL AND (deleted_at IS NULL OR deleted_at >= created_at)
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(created_at)), TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS m FROM kept
), counted AS (
  SELECT m,
    count(*) FILTER (created_at < m AND (deleted_at IS NULL OR deleted_at >= m)) AS opening,
    count(*) FILTER (created_at >= m AND created_at < m + INTERVAL 1 MONTH) AS signups,
    count(*) FILTER (deleted_at >= m AND deleted_at < m + INTERVAL 1 MONTH) AS cancellations,
    coalesce(sum(mrr) FILTER (deleted_at >= m AND deleted_at < m + INTERVAL 1 MONTH), 0) AS lost
  FROM months CROSS JOIN kept GROUP BY m
)
SELECT CAST(m AS DATE) AS month, opening AS opening_customers, signups, cancellations,
  opening + signups - cancellations AS closing_customers,
  CASE WHEN opening > 0 THEN cancellations / opening END AS churn_rate,
  CAST(lost AS DECIMAL(28,2)) AS lost_mrr
FROM counted
