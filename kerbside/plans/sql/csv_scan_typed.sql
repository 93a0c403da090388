WITH texts AS (
    SELECT file_id, list_transform(
        ['id', 'action', 'start_time', 'end_time', 'hour_of_day', 'duration_sec', 'duration_hhmmss', 'observer',
         'location', 'task', 'notes'],
        lambda name: nullif(cells[list_position(names, name)], '')
    ) AS c
    FROM upload_records
    WHERE feed = 'observations'
)
SELECT file_id, CASE WHEN regexp_full_match(c[1], '-?\d+') THEN try_cast(c[1] AS BIGINT) END AS id,
    c[2] AS action, c[3] AS start_time, c[4] AS end_time,
    CASE WHEN regexp_full_match(c[5], '-?\d+') THEN try_cast(c[5] AS INT) END AS hour_of_day,
    CASE WHEN regexp_full_match(c[6], '-?\d+(\.\d+)?') THEN try_cast(c[6] AS DOUBLE) END AS duration_sec,
    c[7] AS duration_hhmmss, c[8] AS observer, c[9] AS location, c[10] AS task, c[11] AS notes
FROM texts
