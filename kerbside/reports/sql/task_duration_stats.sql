SELECT string_split(task, '|')[1] AS primary_task, string_split(task, '|')[2] AS secondary_task,
    action IS NOT DISTINCT FROM 'Delete' AS deleted, count(*) AS row_count,
    sum(valid_sec) AS total_sec, avg(valid_sec) AS mean_sec, max(valid_sec) AS max_sec
FROM timed_observations
GROUP BY ALL
