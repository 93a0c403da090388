WITH wide AS (
    SELECT patientid, indicator, bool_or(v <> 0) AS wide_positive
    FROM patients UNPIVOT (v FOR indicator IN (COLUMNS('^diag_')))
    WHERE patientid IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, EXISTS (
        SELECT 1 FROM diagnoses d
        WHERE d.patientid = wide.patientid AND diagnosis_indicator_value <> 0
            AND 'diag_' || regexp_replace(lower(diagnosis_indicator_name), '[^a-z0-9]', '', 'g') || 'ind' = indicator
    ) AS long_positive
    FROM wide
)
SELECT * FROM compared WHERE wide_positive <> long_positive
