SELECT objectid,
    last(edit_id ORDER BY edited_at, edit_id) AS last_edit_id,
    max(edited_at) AS last_edited_at,
    min(edited_at) AS first_edited_at,
    last(op ORDER BY edited_at, edit_id) = 'delete' AS deleted,
    count(DISTINCT edit_id) AS edit_count
FROM footprint_edits
GROUP BY objectid
