WITH km AS {{kaplan_meier}},
h AS (SELECT unnest([30.0, 90.0, 180.0, 365.0, 730.0, 1095.0, 1825.0]) AS horizon),
c AS (SELECT DISTINCT comparison, side FROM km)
SELECT c.comparison, c.side, h.horizon,
  coalesce((SELECT min(survival) FROM km WHERE km.comparison = c.comparison AND km.side = c.side AND km.time <= h.horizon), 1.0) AS survival
FROM c, h
