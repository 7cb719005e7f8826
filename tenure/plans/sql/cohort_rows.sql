-- Valid rows of the eight compared cohorts; a row may belong to several.
WITH v AS {{valid_targets}}
SELECT 'club' AS comparison, 'A' AS side, restaurant_id, time, event FROM v WHERE has_club = 1
UNION ALL SELECT 'club', 'B', restaurant_id, time, event FROM v WHERE has_club = 0
UNION ALL SELECT 'ifood', 'A', restaurant_id, time, event FROM v WHERE has_ifood = 1
UNION ALL SELECT 'ifood', 'B', restaurant_id, time, event FROM v WHERE has_ifood = 0
UNION ALL SELECT 'club_multistore', 'A', restaurant_id, time, event FROM v WHERE has_club = 1 AND is_multistore_related = 1
UNION ALL SELECT 'club_multistore', 'B', restaurant_id, time, event FROM v WHERE has_club = 0 AND is_multistore_related = 0
UNION ALL SELECT 'delivery_ifood', 'A', restaurant_id, time, event FROM v WHERE only_delivery = 1 AND has_ifood = 1
UNION ALL SELECT 'delivery_ifood', 'B', restaurant_id, time, event FROM v WHERE only_delivery = 1 AND has_ifood = 0
