WITH has AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS people
    FROM (SELECT DISTINCT patientlinkid, diagnosis_indicator_name AS name FROM diagnoses
        WHERE diagnosis_indicator_value <> 0)
    WHERE patientlinkid IS NOT NULL
)
SELECT a.name AS diagnosis_a, b.name AS diagnosis_b, count(*) AS both_count, a.people AS a_count, b.people AS b_count,
    count(*) * (SELECT count(DISTINCT patientlinkid) FROM diagnoses) / (a.people * b.people) AS lift
FROM has a JOIN has b ON a.patientlinkid = b.patientlinkid AND a.name < b.name
GROUP BY a.name, b.name, a.people, b.people
