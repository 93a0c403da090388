SELECT patientlinkid, medicine_indicator_name, medicine_indicator_value, max(patientid) AS patientid, CASE
    WHEN min(received_at) >= TIMESTAMP '2024-01-01' THEN 'inserted'
    WHEN max(patientid) IS DISTINCT FROM max(patientid) FILTER (received_at < TIMESTAMP '2024-01-01') THEN 'updated'
    ELSE 'kept' END AS merge_action
FROM medicines
WHERE medicine_indicator_value <> 0
GROUP BY patientlinkid, medicine_indicator_name, medicine_indicator_value
