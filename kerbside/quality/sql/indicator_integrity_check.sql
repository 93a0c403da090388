WITH judged AS (
    SELECT feed AS table_name, patientid, CASE
        WHEN patientid IS NULL OR patientlinkid IS NULL THEN 'missing_id'
        WHEN NOT EXISTS (SELECT 1 FROM patients p WHERE p.patientid = i.patientid) THEN 'unknown_record'
        WHEN NOT EXISTS (SELECT 1 FROM patients p WHERE p.patientid = i.patientid AND p.patientlinkid = i.patientlinkid)
            THEN 'wrong_person'
        ELSE 'ok' END AS finding
    FROM indicator_rows i
)
SELECT table_name, finding, count(*) AS row_count, count(DISTINCT patientid) AS record_count FROM judged GROUP BY ALL
