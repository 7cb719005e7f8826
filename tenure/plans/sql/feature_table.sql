-- The 26-column feature table: profile inner users, full outer trailing activity and
-- average ticket, without excluded restaurant ids.
WITH profile AS {{entity_profile}},
users_n AS {{users_per_entity}},
trail AS {{trailing_activity}},
ticket AS {{average_ticket}},
base AS (
  SELECT p.*, u.total_users FROM profile p JOIN users_n u USING (restaurant_id)
),
j1 AS (
  SELECT coalesce(b.restaurant_id, t.restaurant_id) AS restaurant_id,
    b.fantasy_name, b.has_club, b.has_ifood, b.is_multistore_related, b.has_fiscal, b.only_delivery, b.has_stone,
    b.sessions_count, b.mrr, b.created_at, b.deleted_at, b.survival_days, b.is_deleted, b.total_users,
    t.revenue_w0, t.revenue_w1, t.revenue_w2, t.revenue_var, t.revenue_std,
    t.sessions_w0, t.sessions_w1, t.sessions_w2, t.sessions_var, t.sessions_std
  FROM base b FULL OUTER JOIN trail t ON b.restaurant_id = t.restaurant_id
),
j2 AS (
  SELECT coalesce(j1.restaurant_id, a.restaurant_id) AS restaurant_id,
    j1.* EXCLUDE (restaurant_id), a.average_table_session
  FROM j1 FULL OUTER JOIN ticket a ON j1.restaurant_id = a.restaurant_id
)
SELECT restaurant_id, fantasy_name, has_club, has_ifood, is_multistore_related, has_fiscal, only_delivery, has_stone,
  sessions_count, mrr, created_at, deleted_at, survival_days, is_deleted, total_users,
  revenue_w0, revenue_w1, revenue_w2, revenue_var, revenue_std,
  sessions_w0, sessions_w1, sessions_w2, sessions_var, sessions_std, average_table_session
FROM j2
WHERE restaurant_id NOT IN (SELECT restaurant_id FROM excluded_restaurants)
