SELECT
    row_number() OVER (
        ORDER BY received_at DESC, shift_report_id DESC, shift_report_date DESC, site DESC, turned_away DESC
    )::INT AS row_no,
    received_at, shift_report_id, shift_report_date, site, turned_away
FROM shift_reports
QUALIFY row_no <= 10
