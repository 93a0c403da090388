WITH activities AS (
    SELECT DISTINCT observer, started, ended, task FROM live_observations
        WHERE task_type = 'STOPWATCH' AND ended > started
), stretches AS (
    SELECT observer, moment,
        date_diff('second', moment, lead(moment) OVER (PARTITION BY observer ORDER BY moment)) AS seconds
    FROM (SELECT observer, started AS moment FROM activities UNION SELECT observer, ended FROM activities)
), levels AS (
    SELECT observer, seconds, count(*) AS running, count(*) FILTER (started = moment) AS new
    FROM stretches JOIN activities USING (observer)
    WHERE started <= moment AND moment < ended
    GROUP BY observer, moment, seconds
)
SELECT observer, sum(new)::BIGINT AS activity_count, sum(seconds)::BIGINT AS busy_sec,
    sum(CASE WHEN running > 1 THEN seconds ELSE 0 END)::BIGINT AS parallel_sec, max(running) AS peak_parallel
FROM levels
GROUP BY observer
