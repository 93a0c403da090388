SELECT patientlinkid, patientid, received_at, quartername, activestatus, gender, age, diag_chronicdiseaseind,
    count(DISTINCT patientid) OVER (PARTITION BY patientlinkid) AS record_count
FROM patients
WHERE patientlinkid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patientlinkid
    ORDER BY patientid DESC, received_at DESC, quartername DESC, activestatus DESC, gender DESC, age DESC,
        diag_chronicdiseaseind DESC
) = 1
