WITH ft AS {{feature_table}}
SELECT feature, null_count, row_count FROM (
  UNPIVOT (
    SELECT count(*) AS row_count,
      count(*) - count(has_club) AS has_club, count(*) - count(has_ifood) AS has_ifood,
      count(*) - count(is_multistore_related) AS is_multistore_related, count(*) - count(has_fiscal) AS has_fiscal,
      count(*) - count(only_delivery) AS only_delivery, count(*) - count(sessions_count) AS sessions_count,
      count(*) - count(mrr) AS mrr, count(*) - count(total_users) AS total_users,
      count(*) - count(revenue_w0) AS revenue_w0, count(*) - count(revenue_w1) AS revenue_w1,
      count(*) - count(revenue_w2) AS revenue_w2, count(*) - count(revenue_var) AS revenue_var,
      count(*) - count(revenue_std) AS revenue_std, count(*) - count(sessions_w0) AS sessions_w0,
      count(*) - count(sessions_w1) AS sessions_w1, count(*) - count(sessions_w2) AS sessions_w2,
      count(*) - count(sessions_var) AS sessions_var, count(*) - count(sessions_std) AS sessions_std,
      count(*) - count(average_table_session) AS average_table_session
    FROM ft
  ) ON COLUMNS(* EXCLUDE (row_count)) INTO NAME feature VALUE null_count
)
