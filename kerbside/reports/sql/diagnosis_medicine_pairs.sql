WITH has AS (
    SELECT *, count(*) OVER (PARTITION BY feed, name) AS people
    FROM (SELECT DISTINCT feed, patientlinkid, name FROM indicator_rows WHERE value <> 0)
    WHERE patientlinkid IS NOT NULL AND name IS NOT NULL
)
SELECT d.name AS diagnosis, m.name AS medicine, count(*) AS person_count, d.people AS diagnosed_count,
    count(*) / d.people AS share
FROM has d JOIN has m USING (patientlinkid)
WHERE d.feed = 'diagnoses' AND m.feed = 'medicines'
GROUP BY d.name, m.name, d.people
