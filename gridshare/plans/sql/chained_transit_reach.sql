WITH RECURSIVE trips AS (
    SELECT from_id, to_id, minutes FROM pair_times WHERE scenario = 'transit' AND from_id != to_id AND minutes <= 60
), journeys AS (
    SELECT *, 1 AS legs FROM trips
    UNION
    SELECT j.from_id, t.to_id, j.minutes + 5 + t.minutes, legs + 1
    FROM journeys j
    JOIN trips t ON t.from_id = j.to_id
    WHERE j.minutes + 5 + t.minutes <= 60
)
SELECT *
FROM journeys
WHERE from_id != to_id
QUALIFY row_number() OVER (PARTITION BY from_id, to_id ORDER BY minutes, legs) = 1
