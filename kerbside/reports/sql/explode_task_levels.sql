SELECT id, (generate_subscripts(string_split(task, '|'), 1) - 1)::INT AS task_level,
    unnest(string_split(task, '|')) AS task_name
FROM observations
UNION ALL
SELECT id, NULL, NULL FROM observations WHERE task IS NULL
