WITH rt AS {{risk_table}}
SELECT comparison, side, time,
  sum(events / at_risk) OVER (PARTITION BY comparison, side ORDER BY time) AS hazard
FROM rt
