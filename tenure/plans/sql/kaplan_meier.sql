WITH rt AS {{risk_table}}
SELECT comparison, side, time, at_risk, events,
  product(1 - events / at_risk) OVER (PARTITION BY comparison, side ORDER BY time) AS survival
FROM rt
