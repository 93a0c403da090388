SELECT coalesce(strftime(started, '%Y-%m'), 'unknown') AS start_month, count(*) AS row_count,
    count(DISTINCT id) AS id_count, min(started) AS first_start, max(started) AS last_start
FROM timed_observations
GROUP BY ALL
