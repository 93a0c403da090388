WITH filled AS (
    SELECT 'patients' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM patients
    UNION ALL BY NAME SELECT 'diagnoses' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM diagnoses
    UNION ALL BY NAME SELECT 'medicines' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM medicines
    UNION ALL BY NAME SELECT 'immunisations' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM immunisations
    UNION ALL BY NAME SELECT 'shift_reports' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM shift_reports
    UNION ALL BY NAME SELECT 'observations' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM observations
)
SELECT table_name, column_name, ordinal_position::INT AS column_position,
    CASE c.data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(c.data_type) END AS data_type,
    row_count, non_null
FROM (FROM filled UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count)))))
JOIN information_schema.columns c USING (table_name, column_name)
