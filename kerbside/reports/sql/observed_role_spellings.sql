SELECT *, first_value(observed) OVER (PARTITION BY role_key ORDER BY row_count DESC, observed) AS standard_spelling
FROM (
    SELECT observed, count(*) AS row_count, regexp_replace(lower(observed), '[ \t\r\n]', '', 'g') AS role_key
    FROM observations WHERE observed IS NOT NULL GROUP BY observed
)
