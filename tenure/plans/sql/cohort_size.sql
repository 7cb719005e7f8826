WITH r AS {{cohort_rows}},
labels AS (SELECT * FROM (VALUES ('club','A'),('club','B'),('ifood','A'),('ifood','B'),('club_multistore','A'),('club_multistore','B'),('delivery_ifood','A'),('delivery_ifood','B')) t(comparison, side))
SELECT l.comparison, l.side, count(r.restaurant_id) AS rows, count(CASE WHEN r.event THEN 1 END) AS events
FROM labels l LEFT JOIN r ON l.comparison = r.comparison AND l.side = r.side
GROUP BY l.comparison, l.side
