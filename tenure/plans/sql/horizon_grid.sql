WITH f AS {{followup_overlap}}
SELECT i::INT AS step_index, f.start_time + i AS horizon
FROM f, range(0, CAST(ceil(f.end_time - f.start_time) AS BIGINT) + 1) r(i)
WHERE f.start_time + i < f.end_time
