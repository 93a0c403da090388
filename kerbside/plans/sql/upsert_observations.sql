SELECT id, start_time, end_time, observer, task, received_at
FROM observations
WHERE id IS NOT NULL
QUALIFY action IS DISTINCT FROM 'Delete' AND row_number() OVER (
    PARTITION BY id
    ORDER BY received_at DESC, action IS NOT DISTINCT FROM 'Delete' DESC, origstarttime IS NOT NULL DESC,
        start_time DESC, end_time DESC, observer DESC, task DESC
) = 1
