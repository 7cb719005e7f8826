WITH s AS {{cohort_survival_at}}
SELECT comparison, side, horizon AS time, survival FROM s
