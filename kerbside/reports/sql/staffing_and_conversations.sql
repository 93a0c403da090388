SELECT staff_count, volunteer_count, count(*) AS report_count,
    sum(list_sum([0, patient_conversations, service_conversations, mental_health_conversations,
                  substance_conversations, suicide_conversations]))::BIGINT AS conversations,
    conversations / nullif(sum(staff_count) + sum(volunteer_count), 0) AS conversations_per_worker,
    avg(turned_away) AS mean_turned_away, avg(shift_rating) AS mean_rating
FROM shift_reports
WHERE staff_count >= 0 AND volunteer_count >= 0
GROUP BY staff_count, volunteer_count
