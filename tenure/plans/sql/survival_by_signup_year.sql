WITH v AS {{valid_targets}},
t AS (
  SELECT year(created_at)::INT AS signup_year, time, count(CASE WHEN event THEN 1 END) AS events, count(*) AS n
  FROM v GROUP BY ALL
), rt AS (
  SELECT signup_year, time, sum(n) OVER (PARTITION BY signup_year ORDER BY time DESC) AS at_risk, events FROM t
)
SELECT signup_year, time, at_risk, events,
  product(1 - events / at_risk) OVER (PARTITION BY signup_year ORDER BY time) AS survival
FROM rt
