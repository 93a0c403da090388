-- The three indicator extracts under common column names.
SELECT 'diagnoses' AS feed, 'DIAGNOSIS' AS kind, patientid, patientlinkid,
       diagnosis_indicator_name AS name, diagnosis_indicator_value AS value, received_at
FROM diagnoses
UNION ALL
SELECT 'medicines', 'MEDICINE', patientid, patientlinkid, medicine_indicator_name, medicine_indicator_value, received_at
FROM medicines
UNION ALL
SELECT 'immunisations', 'IMMUNISATION', patientid, patientlinkid,
       immunisation_indicator_name, immunisation_indicator_value, received_at
FROM immunisations
