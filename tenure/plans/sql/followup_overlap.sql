WITH tr AS {{training_rows}}, te AS {{test_rows}}
SELECT (SELECT count(*) FROM tr) AS train_rows, (SELECT count(*) FROM te) AS test_rows,
  greatest((SELECT min(time) FROM tr), (SELECT min(time) FROM te)) AS start_time,
  least((SELECT max(time) FROM tr), (SELECT max(time) FROM te)) AS end_time
