SELECT c.from_id, count(*) AS car_destinations, count(t.minutes) AS shared_destinations,
    sum(t.minutes) / nullif(sum(c.minutes) FILTER (t.minutes IS NOT NULL), 0) AS time_ratio
FROM pair_times c
LEFT JOIN pair_times t ON t.scenario = 'transit' AND t.from_id = c.from_id AND t.to_id = c.to_id
WHERE c.scenario = 'car' AND c.from_id != c.to_id
GROUP BY c.from_id
