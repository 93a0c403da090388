WITH activities AS (
    SELECT DISTINCT observer, started, ended, task AS activity
    FROM live_observations WHERE task_type = 'STOPWATCH' AND task IS NOT NULL
), talks AS (
    SELECT DISTINCT observer, started, ended, string_split(task, '|')[1] AS topic
    FROM live_observations WHERE task_type = 'TOPIC' AND task IS NOT NULL
)
SELECT activity, topic, count(*) AS match_count,
    sum(date_diff('second', greatest(a.started, t.started), least(a.ended, t.ended)))::BIGINT AS overlap_sec
FROM activities a JOIN talks t USING (observer)
WHERE least(a.ended, t.ended) > greatest(a.started, t.started)
GROUP BY ALL
