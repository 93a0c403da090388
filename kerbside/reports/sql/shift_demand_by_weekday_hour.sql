SELECT city, isodow(shift_start)::INT AS start_weekday, hour(shift_start)::INT AS start_hour, count(*) AS report_count,
    sum(epoch(shift_end - shift_start)) / 3600 AS shift_hours,
    coalesce(sum(patient_conversations), 0)::BIGINT AS conversations,
    coalesce(sum(turned_away), 0)::BIGINT AS total_turned_away,
    total_turned_away / shift_hours AS turned_away_per_hour
FROM timed_shifts
WHERE shift_end > shift_start
GROUP BY 1, 2, 3
