SELECT shift_report_id, filed AS report_time, shift_start AS start_time_converted, shift_end AS end_time_converted,
    shift_end >= shift_start AS times_consistent
FROM timed_shifts
