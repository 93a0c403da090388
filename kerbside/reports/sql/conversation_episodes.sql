WITH records AS (
    SELECT * FROM live_observations WHERE ended > started
), openings AS (
    SELECT DISTINCT observer, started AS episode_start
    FROM records r
    WHERE NOT EXISTS (SELECT 1 FROM records e
        WHERE e.observer = r.observer AND e.started < r.started AND e.ended >= r.started)
)
SELECT r.observer, episode_start, max(ended) AS episode_end,
    date_diff('second', episode_start, max(ended)) AS length_sec,
    count(DISTINCT id) AS record_count, count(DISTINCT task) FILTER (task_type = 'TOPIC') AS topic_count
FROM records r ASOF JOIN openings o ON r.observer = o.observer AND r.started >= o.episode_start
GROUP BY r.observer, episode_start
