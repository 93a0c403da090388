WITH shifts AS (
    SELECT shift_report_id, site, shift_start, shift_end, max(turned_away) AS turned_away
    FROM timed_shifts WHERE site IS NOT NULL AND shift_end > shift_start GROUP BY ALL
), matched AS (
    SELECT shifts.*, started, ended,
        max(ended) OVER (
            PARTITION BY shift_report_id, site, shift_start, shift_end ORDER BY started, ended
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached
    FROM shifts LEFT JOIN (SELECT * FROM timed_observations WHERE ended > started)
        ON location = site AND started < shift_end AND ended > shift_start
)
SELECT shift_report_id, site, shift_start, shift_end, turned_away, count(started) AS observation_count,
    coalesce(sum(greatest(0, date_diff('second', greatest(started, reached, shift_start), least(ended, shift_end))))
        FILTER (started IS NOT NULL), 0)::BIGINT AS observed_sec
FROM matched
GROUP BY ALL
