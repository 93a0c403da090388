-- All observations, with start and end parsed or null.
SELECT *,
    CASE WHEN regexp_full_match(start_time, '\d{4}-[A-Za-z]{3}-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
         THEN try_strptime(start_time, '%Y-%b-%d %H:%M:%S') END AS started,
    CASE WHEN regexp_full_match(end_time, '\d{4}-[A-Za-z]{3}-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
         THEN try_strptime(end_time, '%Y-%b-%d %H:%M:%S') END AS ended,
    CASE WHEN isfinite(duration_sec) AND duration_sec >= 0 THEN duration_sec END AS valid_sec
FROM observations
