WITH people AS (
    SELECT patientlinkid, count(DISTINCT patientid) AS record_count, max(patientid) AS latest_patientid
    FROM patients WHERE patientlinkid IS NOT NULL GROUP BY patientlinkid
), names AS (
    SELECT DISTINCT patientlinkid, feed, name FROM indicator_rows WHERE value <> 0 AND name IS NOT NULL
)
SELECT patientlinkid, record_count, latest_patientid,
    count(name) FILTER (feed = 'diagnoses') AS diagnosis_count,
    count(name) FILTER (feed = 'medicines') AS medicine_count,
    count(name) FILTER (feed = 'immunisations') AS immunisation_count,
    string_agg(name, '|' ORDER BY name) FILTER (feed = 'diagnoses') AS diagnosis_names
FROM people LEFT JOIN names USING (patientlinkid)
GROUP BY ALL
