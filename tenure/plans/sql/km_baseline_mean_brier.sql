WITH b AS {{km_baseline_brier}}
SELECT count(*) AS horizons, avg(brier) AS mean_brier FROM b
