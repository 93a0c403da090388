WITH forms AS (
    FROM shift_reports WHERE shift_report_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shift_report_id
        ORDER BY received_at DESC, medical_consults DESC, turned_away DESC, site DESC, shift_report_date DESC,
            staff_count DESC, volunteer_count DESC, nursing_consults DESC, nurse_practitioner_consults DESC,
            allied_health DESC, referrals DESC, patient_conversations DESC, service_conversations DESC,
            mental_health_conversations DESC, substance_conversations DESC, suicide_conversations DESC,
            health_education DESC, medical_education DESC, shift_rating DESC
    ) = 1
), cells AS MATERIALIZED (
    SELECT record, name, nullif(nullif(v, -1), 999) AS v
    FROM (
        SELECT row_number() OVER () AS record,
            * EXCLUDE (shift_report_id, shift_report_date, start_time, end_time, city, site, comments, received_at)
        FROM forms
    ) UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (record))))
), pairs AS (
    SELECT a.name AS column_x, b.name AS column_y, a.v + 0 * b.v AS x, b.v + 0 * a.v AS y
    FROM cells a JOIN cells b ON a.record = b.record AND a.name < b.name
)
SELECT column_x, column_y, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY column_x, column_y
