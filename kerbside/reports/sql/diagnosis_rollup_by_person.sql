SELECT coalesce(linked_people.person_id, patientlinkid) AS person_id,
    diagnosis_indicator_name, diagnosis_indicator_value, max(patientid) AS patientid
FROM diagnoses LEFT JOIN linked_people USING (patientlinkid)
WHERE diagnosis_indicator_value <> 0
GROUP BY ALL
