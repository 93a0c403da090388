SELECT patientid, patientlinkid, quartername, split_part(metric, '_', 1) AS family, metric, metric_value
FROM (SELECT patientid, patientlinkid, quartername, COLUMNS('^(diag|imm|mbs|meas|med)_')::DOUBLE FROM patients)
UNPIVOT (metric_value FOR metric IN (COLUMNS('^(diag|imm|mbs|meas|med)_')))
