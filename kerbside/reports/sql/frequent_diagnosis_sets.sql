WITH RECURSIVE has AS (
    SELECT DISTINCT patientid, diagnosis_indicator_name AS name
    FROM diagnoses
    WHERE diagnosis_indicator_value <> 0 AND patientid IS NOT NULL AND diagnosis_indicator_name IS NOT NULL
), subsets(patientid, names) AS (
    SELECT patientid, [name] FROM has
    UNION ALL
    SELECT patientid, list_append(names, name) FROM subsets JOIN has USING (patientid) WHERE name > names[-1]
)
SELECT array_to_string(names, '|') AS diagnosis_set, len(names)::INT AS set_size, count(*) AS record_count,
    count(*) / (SELECT count(DISTINCT patientid) FROM diagnoses) AS support
FROM subsets
GROUP BY names
HAVING count(*) >= 5 AND count(*) * 100 >= (SELECT count(DISTINCT patientid) FROM diagnoses)
