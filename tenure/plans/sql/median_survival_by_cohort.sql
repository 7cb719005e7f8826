WITH km AS {{kaplan_meier}}, r AS {{cohort_rows}},
sizes AS (SELECT comparison, side, count(*) AS rows, count(CASE WHEN event THEN 1 END) AS events FROM r GROUP BY ALL),
med AS (SELECT comparison, side, min(time) AS median_days FROM km WHERE events > 0 AND survival <= 0.5 GROUP BY ALL)
SELECT s.comparison, s.side, s.rows, s.events, m.median_days
FROM sizes s LEFT JOIN med m USING (comparison, side)
