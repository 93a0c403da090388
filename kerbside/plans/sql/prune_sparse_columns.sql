SELECT column_name, non_null, regexp_matches(column_name, '^(diag|imm|mbs|meas|med)_') AS is_metric,
    NOT is_metric OR non_null >= 2 AS kept
FROM (SELECT count(COLUMNS(*)) FROM patients) UNPIVOT (non_null FOR column_name IN (COLUMNS(*)))
