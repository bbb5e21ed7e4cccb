SELECT from_id, to_id, t.minutes AS transit_minutes, u.minutes AS upgrade_minutes,
    CASE
        WHEN t.minutes IS NULL THEN 'gained'
        WHEN u.minutes IS NULL THEN 'lost'
        WHEN u.minutes < t.minutes THEN 'faster'
        ELSE 'slower'
    END AS change
FROM (SELECT * FROM pair_times WHERE scenario = 'transit') t
FULL JOIN (SELECT * FROM pair_times WHERE scenario = 'upgrade') u USING (from_id, to_id)
WHERE t.minutes IS DISTINCT FROM u.minutes
