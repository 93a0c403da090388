SELECT shift_report_id, site, shift_start, shift_end, max(turned_away) AS turned_away
FROM timed_shifts
WHERE site IS NOT NULL AND shift_end > shift_start AND NOT EXISTS (
    SELECT 1 FROM timed_observations
    WHERE location = site AND ended >= started AND started < shift_end AND ended >= shift_start
)
GROUP BY ALL
