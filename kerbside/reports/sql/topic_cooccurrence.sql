WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY task) AS intervals
    FROM (SELECT DISTINCT observer, started, ended, task FROM live_observations WHERE task_type = 'TOPIC')
)
SELECT a.task AS topic_a, b.task AS topic_b, count(*) AS shared_intervals,
    count(*) / (a.intervals + b.intervals - count(*)) AS jaccard
FROM tags a JOIN tags b USING (observer, started, ended)
WHERE a.task < b.task
GROUP BY a.task, b.task, a.intervals, b.intervals
