SELECT shift_report_id, shift_report_date, site, medical_consults, turned_away, received_at, CASE
    WHEN min(received_at) OVER (PARTITION BY shift_report_id) >= TIMESTAMP '2024-01-01' THEN 'inserted'
    WHEN received_at >= TIMESTAMP '2024-01-01' THEN 'updated'
    ELSE 'kept' END AS merge_action
FROM shift_reports
WHERE shift_report_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY shift_report_id
    ORDER BY received_at DESC, medical_consults DESC, turned_away DESC, site DESC, shift_report_date DESC
) = 1
