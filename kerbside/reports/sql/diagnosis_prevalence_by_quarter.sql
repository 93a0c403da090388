WITH quarters AS (
    SELECT quartername, count(DISTINCT patientid) AS quarter_records FROM patients GROUP BY quartername
)
SELECT quartername, diagnosis_indicator_name AS diagnosis, count(DISTINCT patientid) AS positive_records,
    quarter_records,
    count(DISTINCT patientid) / quarter_records AS prevalence
FROM patients JOIN diagnoses USING (patientid) JOIN quarters USING (quartername)
WHERE diagnosis_indicator_value <> 0 AND diagnosis_indicator_name IS NOT NULL
GROUP BY quartername, diagnosis, quarter_records
