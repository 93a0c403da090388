WITH shifts AS (
    SELECT DISTINCT site, shift_start, shift_end, staff_count, volunteer_count FROM timed_shifts
), talks AS (
    SELECT DISTINCT observer, location, started, date_diff('second', started, ended) AS seconds
    FROM timed_observations
    WHERE task_type = 'TOPIC' AND action IS DISTINCT FROM 'Delete' AND ended >= started
)
SELECT staff_count, volunteer_count, count(DISTINCT (site, shift_start, shift_end)) AS shift_count,
    count(*) AS conversation_count, avg(seconds) AS mean_sec, max(seconds) AS max_sec
FROM shifts JOIN talks ON site = location AND started >= shift_start AND started < shift_end
GROUP BY ALL
