-- Training side of the evaluation split: restaurant ids not divisible by 5.
WITH v AS {{valid_targets}}
SELECT restaurant_id, event, time FROM v WHERE restaurant_id % 5 <> 0
