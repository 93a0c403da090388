WITH cells AS (
    SELECT column_name, text,
        CASE WHEN regexp_matches(column_name,
            '_count$|consults$|conversations$|education$|allied|referrals|turned|rating')
             THEN text::INT END AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shift_reports) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(text) AS non_null, count(*) - count(text) AS null_count,
    count(DISTINCT text) AS distinct_values,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean, stddev_samp(number) AS std_dev,
    quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS median, quantile_cont(number, 0.75) AS q3
FROM cells
GROUP BY column_name
