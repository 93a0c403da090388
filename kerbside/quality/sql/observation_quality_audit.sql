WITH clocked AS (
    SELECT *,
        CASE WHEN regexp_full_match(duration_hhmmss, '\d+:\d+:\d+(\.\d+)?')
             THEN split_part(duration_hhmmss, ':', 1)::DOUBLE * 3600 + split_part(duration_hhmmss, ':', 2)::DOUBLE * 60
                + split_part(duration_hhmmss, ':', 3)::DOUBLE END AS clock_sec
    FROM timed_observations
), judged AS (
    SELECT id, received_at, unnest([
        CASE WHEN id IS NULL THEN 'no_id' END,
        CASE WHEN started IS NULL OR ended IS NULL THEN 'bad_time' END,
        CASE WHEN ended < started THEN 'end_before_start' END,
        CASE WHEN hour_of_day <> hour(started) THEN 'wrong_hour' END,
        CASE WHEN valid_sec IS NULL THEN 'bad_duration' END,
        CASE WHEN abs(valid_sec - date_diff('second', started, ended)) > 2 THEN 'duration_mismatch' END,
        CASE WHEN clock_sec IS NULL THEN 'bad_clock' END,
        CASE WHEN abs(clock_sec - valid_sec) > 2 THEN 'clock_mismatch' END
    ]) AS problem
    FROM clocked
)
SELECT * FROM judged WHERE problem IS NOT NULL
