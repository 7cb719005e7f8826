-- Naive statement: every test row against every horizon, curves read as step functions.
WITH km AS {{pooled_kaplan_meier}}, cw AS {{censoring_weights}}, te AS {{test_rows}}, h AS {{horizon_grid}},
sh AS (SELECT h.horizon, coalesce((SELECT min(survival) FROM km WHERE km.time <= h.horizon), 1.0) AS s,
              coalesce((SELECT g FROM cw WHERE cw.time <= h.horizon ORDER BY cw.time DESC LIMIT 1), 1.0) AS gh FROM h),
gt AS (SELECT te.*, coalesce((SELECT g FROM cw WHERE cw.time <= te.time ORDER BY cw.time DESC LIMIT 1), 1.0) AS g_t FROM te)
SELECT sh.horizon, avg(
  CASE WHEN gt.event AND gt.time <= sh.horizon THEN CASE WHEN gt.g_t > 0 THEN sh.s * sh.s / gt.g_t ELSE 0 END
       WHEN gt.time > sh.horizon THEN CASE WHEN sh.gh > 0 THEN (1 - sh.s) * (1 - sh.s) / sh.gh ELSE 0 END
       ELSE 0 END) AS brier
FROM sh, gt GROUP BY sh.horizon
