WITH ft AS {{feature_table}}, v AS (SELECT coalesce(survival_days, 0) AS d FROM ft),
q AS (SELECT count(*) AS row_count, quantile_cont(d, 0.25) AS q1, quantile_cont(d, 0.5) AS median,
        quantile_cont(d, 0.75) AS q3, avg(d) AS mean FROM v)
SELECT row_count, q1, median, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
  q3 + 1.5 * (q3 - q1) AS upper_fence, mean FROM q
