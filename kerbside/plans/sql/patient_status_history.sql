WITH quarters AS (
    SELECT patientlinkid, quartername, activestatus, smokingstatus
    FROM patients
    WHERE patientlinkid IS NOT NULL AND regexp_full_match(quartername, '[0-9]{4}-Q[1-4]')
    QUALIFY row_number() OVER (
        PARTITION BY patientlinkid, quartername
        ORDER BY patientid DESC, received_at DESC, activestatus DESC, smokingstatus DESC
    ) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY patientlinkid ORDER BY quartername)
        - row_number() OVER (PARTITION BY patientlinkid, activestatus, smokingstatus ORDER BY quartername) AS island
    FROM quarters
)
SELECT patientlinkid, min(quartername) AS valid_from,
    lead(min(quartername)) OVER (PARTITION BY patientlinkid ORDER BY min(quartername)) AS valid_to,
    activestatus, smokingstatus, count(*) AS quarter_count
FROM islands
GROUP BY patientlinkid, activestatus, smokingstatus, island
