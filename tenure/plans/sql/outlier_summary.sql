WITH o AS {{iqr_outliers}}
SELECT count(*) AS outlier_count, avg(survival_days) AS mean_days, avg(survival_days) / 365 AS mean_years FROM o
