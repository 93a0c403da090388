SELECT patientlinkid, diagnosis_indicator_name, diagnosis_indicator_value, max(patientid) AS patientid
FROM diagnoses
WHERE diagnosis_indicator_value <> 0
GROUP BY ALL
