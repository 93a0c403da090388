WITH counts AS (
    SELECT indicator, diag_chronicdiseaseind AS chronic_value, indicator_value, count(*) AS row_count
    FROM patients UNPIVOT INCLUDE NULLS (
        indicator_value FOR indicator IN (diag_mentalhealthind, diag_depressionind, diag_anxietyind, diag_drugabuseind)
    )
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY indicator, chronic_value) AS share,
    sum(row_count) OVER (PARTITION BY indicator, chronic_value)
        * sum(row_count) OVER (PARTITION BY indicator, indicator_value)
        / sum(row_count) OVER (PARTITION BY indicator) AS expected_count
FROM counts
