-- Shift reports with their three times parsed, and start and end rebuilt.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(shift_report_date, '(?i)\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):\d\d:\d\d [AP]M')
             THEN try_strptime(upper(shift_report_date), '%d/%m/%Y %I:%M:%S %p') END AS filed,
        CASE WHEN regexp_full_match(start_time, '(?i)30/12/1899 (0?[1-9]|1[0-2]):\d\d:\d\d [AP]M')
             THEN try_strptime(upper(start_time), '%d/%m/%Y %I:%M:%S %p')::TIME END AS start_clock,
        CASE WHEN regexp_full_match(end_time, '(?i)30/12/1899 (0?[1-9]|1[0-2]):\d\d:\d\d [AP]M')
             THEN try_strptime(upper(end_time), '%d/%m/%Y %I:%M:%S %p')::TIME END AS end_clock
    FROM shift_reports
)
SELECT *,
    filed::DATE + start_clock - to_days((start_clock > filed::TIME)::INT) AS shift_start,
    filed::DATE + end_clock - to_days((end_clock > filed::TIME)::INT) AS shift_end
FROM parsed
