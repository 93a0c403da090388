WITH arrivals(table_name, received_at, cells) AS (
    SELECT 'patients', received_at, list_value(UNPACK(COLUMNS(* EXCLUDE (received_at))::VARCHAR)) FROM patients
    UNION ALL
    SELECT 'diagnoses', received_at, list_value(UNPACK(COLUMNS(* EXCLUDE (received_at))::VARCHAR)) FROM diagnoses
    UNION ALL
    SELECT 'medicines', received_at, list_value(UNPACK(COLUMNS(* EXCLUDE (received_at))::VARCHAR)) FROM medicines
    UNION ALL
    SELECT 'immunisations', received_at, list_value(UNPACK(COLUMNS(* EXCLUDE (received_at))::VARCHAR))
        FROM immunisations
    UNION ALL
    SELECT 'shift_reports', received_at, list_value(UNPACK(COLUMNS(* EXCLUDE (received_at))::VARCHAR))
        FROM shift_reports
    UNION ALL
    SELECT 'observations', received_at, list_value(UNPACK(COLUMNS(* EXCLUDE (received_at))::VARCHAR)) FROM observations
), records AS (
    SELECT table_name, list_count(cells) > 0 AS filled, count(*) AS copies, count(DISTINCT received_at) AS times
    FROM arrivals GROUP BY table_name, cells
)
SELECT table_name, sum(copies)::BIGINT AS row_count, sum(if(filled, 0, copies))::BIGINT AS empty_rows,
    count(*) FILTER (filled) AS distinct_records,
    count(*) FILTER (filled AND copies > 1) AS repeated_records,
    count(*) FILTER (filled AND times > 1) AS resent_records
FROM records
GROUP BY table_name
