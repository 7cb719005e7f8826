WITH tr AS {{training_rows}},
t AS (SELECT time, count(CASE WHEN event THEN 1 END) AS events, count(*) AS n FROM tr GROUP BY time),
rt AS (SELECT time, sum(n) OVER (ORDER BY time DESC) AS at_risk, events FROM t)
SELECT time, at_risk, events, product(1 - events / at_risk) OVER (ORDER BY time) AS survival FROM rt
