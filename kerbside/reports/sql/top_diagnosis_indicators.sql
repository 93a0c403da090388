WITH totals AS (
    SELECT indicator, count(*) FILTER (v <> 0) AS positive_rows,
        count(DISTINCT patientlinkid) FILTER (v <> 0) AS person_count,
        count(*) FILTER (v <> 0) / nullif(count(v), 0) AS share
    FROM patients UNPIVOT INCLUDE NULLS (v FOR indicator IN (COLUMNS('^diag_')))
    GROUP BY indicator
)
SELECT row_number() OVER (ORDER BY positive_rows DESC, indicator)::INT AS place, * FROM totals QUALIFY place <= 5
