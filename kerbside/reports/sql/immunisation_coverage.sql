WITH people AS (
    SELECT patientlinkid, coalesce(bool_or(diag_chronicdiseaseind <> 0), false) AS chronic
    FROM patients WHERE patientlinkid IS NOT NULL GROUP BY patientlinkid
), offered AS (
    SELECT *, unnest((SELECT list_distinct(list(immunisation_indicator_name)) FROM immunisations)) AS vaccine
        FROM people
), given AS (
    SELECT DISTINCT patientlinkid, immunisation_indicator_name AS vaccine, true AS immunised
    FROM immunisations WHERE immunisation_indicator_value <> 0
)
SELECT vaccine, chronic, count(*) AS person_count, count(immunised) AS immunised_count,
    count(immunised) / count(*) AS coverage
FROM offered LEFT JOIN given USING (patientlinkid, vaccine)
GROUP BY vaccine, chronic
