WITH totals AS (
    SELECT city, date_trunc('month', filed)::DATE AS month_start, measure, count(*) AS report_count,
        sum(v)::BIGINT AS total
    FROM timed_shifts
    UNPIVOT (v FOR measure IN (COLUMNS('consults$|conversations$|education$|allied_health|referrals|turned_away')))
    WHERE filed IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, t.total - earlier.total AS total_change
FROM totals t LEFT JOIN totals earlier
    ON t.city IS NOT DISTINCT FROM earlier.city AND t.measure = earlier.measure
    AND t.month_start = earlier.month_start + INTERVAL 1 MONTH
