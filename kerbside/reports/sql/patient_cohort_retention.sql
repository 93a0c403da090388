WITH visits AS (
    SELECT DISTINCT patientlinkid, quartername, min(quartername) OVER (PARTITION BY patientlinkid) AS cohort
    FROM patients
    WHERE patientlinkid IS NOT NULL AND regexp_full_match(quartername, '[0-9]{4}-Q[1-4]')
)
SELECT cohort, (quartername[:4]::INT - cohort[:4]::INT) * 4 + quartername[7]::INT - cohort[7]::INT AS quarters_since,
    count(*) AS person_count,
    count(*) / (SELECT count(DISTINCT patientlinkid) FROM visits c WHERE c.cohort = visits.cohort) AS retention
FROM visits
GROUP BY cohort, quartername
