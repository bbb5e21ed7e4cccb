WITH cells AS (
    SELECT grid_id, pop_total, jobs_total FROM hex_rows
), links AS (
    SELECT from_id, to_id, minutes AS link_minutes
    FROM pair_times
    WHERE scenario = 'car' AND from_id != to_id
        AND from_id IN (SELECT grid_id FROM cells) AND to_id IN (SELECT grid_id FROM cells)
), connections AS (
    SELECT from_id, to_id, minutes + 5 AS minutes FROM chained_transit_reach
    UNION ALL
    SELECT grid_id, grid_id, 0 FROM cells
), opened AS (
    SELECT l.from_id, l.to_id, o.grid_id, o.pop_total, count(*) AS pairs, sum(d.jobs_total) AS jobs
    FROM links l
    JOIN connections a ON a.to_id = l.from_id
    JOIN connections b ON b.from_id = l.to_id
    JOIN cells o ON o.grid_id = a.from_id
    JOIN cells d ON d.grid_id = b.to_id
    ANTI JOIN connections known ON known.from_id = a.from_id AND known.to_id = b.to_id
    WHERE link_minutes <= 60 - a.minutes - b.minutes
    GROUP BY ALL
)
SELECT from_id, to_id, link_minutes, coalesce(sum(pairs), 0)::BIGINT AS pairs_opened,
    coalesce(sum(pop_total), 0) AS residents_helped, coalesce(sum(pop_total * jobs), 0) AS access_gain
FROM links
LEFT JOIN opened USING (from_id, to_id)
GROUP BY ALL
