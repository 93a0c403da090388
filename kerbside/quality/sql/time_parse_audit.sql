SELECT table_name, column_name, count(*) FILTER (text IS NULL) AS null_cells, count(moment) AS parsed_cells,
    count(text) FILTER (moment IS NULL) AS rejected_cells, min(moment) AS earliest, max(moment) AS latest
FROM (
    SELECT 'observations' AS table_name, 'start_time' AS column_name, start_time AS text, started AS moment
    FROM timed_observations
    UNION ALL SELECT 'observations', 'end_time', end_time, ended FROM timed_observations
    UNION ALL SELECT 'shift_reports', 'shift_report_date', shift_report_date, filed FROM timed_shifts
    UNION ALL SELECT 'shift_reports', 'start_time', start_time, DATE '1970-01-01' + start_clock FROM timed_shifts
    UNION ALL SELECT 'shift_reports', 'end_time', end_time, DATE '1970-01-01' + end_clock FROM timed_shifts
)
GROUP BY ALL
