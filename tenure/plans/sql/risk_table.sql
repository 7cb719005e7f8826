WITH r AS {{cohort_rows}},
t AS (
  SELECT comparison, side, time, count(CASE WHEN event THEN 1 END) AS events,
    count(CASE WHEN NOT event THEN 1 END) AS censored, count(*) AS n
  FROM r GROUP BY comparison, side, time
)
SELECT comparison, side, time,
  sum(n) OVER (PARTITION BY comparison, side ORDER BY time DESC) AS at_risk, events, censored
FROM t
