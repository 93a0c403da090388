-- Each link id with the least link id that it is connected to, and the number of those.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.patientlinkid AS a, b.patientlinkid AS b
    FROM patients a JOIN patients b USING (patientid)
    WHERE a.patientlinkid <> b.patientlinkid
), reach(patientlinkid, other) AS (
    SELECT DISTINCT patientlinkid, patientlinkid FROM patients WHERE patientlinkid IS NOT NULL
    UNION
    SELECT patientlinkid, b FROM reach JOIN links ON other = a
)
SELECT patientlinkid, min(other) AS person_id, count(*) AS link_count FROM reach GROUP BY patientlinkid
