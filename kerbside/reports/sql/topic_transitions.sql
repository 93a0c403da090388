WITH steps AS (
    SELECT DISTINCT observer, started, ended, string_split(task, '|')[1] AS topic,
        dense_rank() OVER (PARTITION BY observer ORDER BY started, ended) AS step
    FROM live_observations
    WHERE task_type = 'TOPIC' AND task IS NOT NULL
)
SELECT a.topic AS from_topic, b.topic AS to_topic, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.topic) AS share
FROM steps a JOIN steps b ON a.observer = b.observer AND b.step = a.step + 1
WHERE b.started <= a.ended + INTERVAL 300 SECOND
GROUP BY a.topic, b.topic
