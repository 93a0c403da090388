WITH forms AS (
    FROM timed_shifts WHERE shift_report_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shift_report_id
        ORDER BY received_at DESC, medical_consults DESC, turned_away DESC, site DESC, shift_report_date DESC,
            start_time DESC, end_time DESC
    ) = 1
), shifts AS (
    SELECT site, shift_start, shift_end, nullif(nullif(turned_away, -1), 999) AS turned_away
    FROM forms WHERE site IS NOT NULL AND shift_end > shift_start
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM timed_observations
        WHERE location = site AND ended >= started AND started < shift_end AND ended >= shift_start
    ) AS captured
    FROM shifts
)
SELECT site, captured, count(*) AS shift_count, count(*) FILTER (turned_away > 0) AS affected_shifts,
    sum(turned_away)::BIGINT AS total_turned_away, avg(turned_away) AS mean_turned_away
FROM judged
GROUP BY ALL
