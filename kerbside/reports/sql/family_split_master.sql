SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^(diag|imm|mbs|meas|med)_')) FROM patients
