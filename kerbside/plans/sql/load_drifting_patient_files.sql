WITH accepted AS (
    SELECT file_id, names FROM upload_headers
    WHERE NOT repeats AND file_id IN (SELECT min(file_id) FROM extract_files WHERE feed = 'patients' GROUP BY content)
), records AS (
    SELECT * FROM upload_records WHERE file_id IN (SELECT file_id FROM accepted)
), filled AS (
    SELECT column_name, count(nullif(cell, '')) AS non_null
    FROM (SELECT unnest(names) AS column_name, unnest(cells) AS cell FROM records
          UNION ALL SELECT unnest(names), NULL FROM accepted)
    WHERE column_name <> ''
    GROUP BY column_name
)
SELECT 'PATIENT_' || unnest(CASE
        WHEN column_name IN ('patientid', 'patientlinkid', 'quartername')
            THEN ['MASTER', 'DIAG_METRICS', 'IMM_METRICS', 'MBS_METRICS', 'MEAS_METRICS', 'MED_METRICS']
        WHEN regexp_matches(column_name, '^(diag|imm|mbs|meas|med)_')
            THEN [upper(split_part(column_name, '_', 1)) || '_METRICS']
        ELSE ['MASTER'] END) AS table_name,
    column_name, (SELECT count(*) FROM records) AS row_count, non_null
FROM filled
