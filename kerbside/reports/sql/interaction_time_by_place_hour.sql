SELECT location, hour(started)::INT AS start_hour, count(*) AS interval_count,
    sum(seconds) AS total_sec, avg(seconds) AS mean_sec, max(seconds) AS max_sec
FROM (
    SELECT started, min(location) AS location, max(valid_sec) AS seconds
    FROM timed_observations WHERE started IS NOT NULL AND ended IS NOT NULL GROUP BY observer, started, ended
)
WHERE seconds IS NOT NULL
GROUP BY ALL
