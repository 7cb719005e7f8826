WITH tr AS {{training_rows}},
t AS (
  SELECT time, count(CASE WHEN event THEN 1 END) AS events, count(CASE WHEN NOT event THEN 1 END) AS censored, count(*) AS n
  FROM tr GROUP BY time
), rt AS (SELECT time, sum(n) OVER (ORDER BY time DESC) AS at_risk, events, censored FROM t)
SELECT time, at_risk, events, censored,
  product(CASE WHEN at_risk - events > 0 THEN 1 - censored / (at_risk - events) ELSE 1 END) OVER (ORDER BY time) AS g
FROM rt
