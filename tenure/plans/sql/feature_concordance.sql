-- Naive statement: every comparable pair of valid rows, per feature.
WITH v AS {{valid_targets}},
long AS (
  UNPIVOT (SELECT restaurant_id, time, event,
      has_club::DOUBLE AS has_club, has_ifood::DOUBLE AS has_ifood, is_multistore_related::DOUBLE AS is_multistore_related,
      has_fiscal::DOUBLE AS has_fiscal, only_delivery::DOUBLE AS only_delivery, sessions_count::DOUBLE AS sessions_count,
      mrr::DOUBLE AS mrr, total_users::DOUBLE AS total_users, revenue_w0::DOUBLE AS revenue_w0, revenue_w1::DOUBLE AS revenue_w1,
      revenue_w2::DOUBLE AS revenue_w2, revenue_var::DOUBLE AS revenue_var, revenue_std::DOUBLE AS revenue_std,
      sessions_w0::DOUBLE AS sessions_w0, sessions_w1::DOUBLE AS sessions_w1, sessions_w2::DOUBLE AS sessions_w2,
      sessions_var::DOUBLE AS sessions_var, sessions_std::DOUBLE AS sessions_std,
      average_table_session::DOUBLE AS average_table_session FROM v)
  ON COLUMNS(* EXCLUDE (restaurant_id, time, event)) INTO NAME feature VALUE risk
),
pairs AS (
  SELECT i.feature, abs(i.risk - j.risk) <= 1e-8 AS tie, i.risk > j.risk AS conc
  FROM long i JOIN long j ON i.feature = j.feature
  WHERE i.event AND (j.time > i.time OR (j.time = i.time AND NOT j.event))
),
c AS (
  SELECT feature, count(*) AS comparable, count(CASE WHEN NOT tie AND conc THEN 1 END) AS concordant,
    count(CASE WHEN NOT tie AND NOT conc THEN 1 END) AS discordant, count(CASE WHEN tie THEN 1 END) AS tied
  FROM pairs GROUP BY feature
),
names AS (SELECT unnest(['has_club','has_ifood','is_multistore_related','has_fiscal','only_delivery','sessions_count','mrr','total_users','revenue_w0','revenue_w1','revenue_w2','revenue_var','revenue_std','sessions_w0','sessions_w1','sessions_w2','sessions_var','sessions_std','average_table_session']) AS feature)
SELECT n.feature, coalesce(comparable, 0) AS comparable, coalesce(concordant, 0) AS concordant,
  coalesce(discordant, 0) AS discordant, coalesce(tied, 0) AS tied,
  CASE WHEN comparable > 0 THEN (concordant + 0.5 * tied) / comparable END AS c_index
FROM names n LEFT JOIN c USING (feature)
