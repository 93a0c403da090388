SELECT measure, measure_value, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY measure) AS share,
    sum(count(*)) OVER (PARTITION BY measure ORDER BY measure_value) / sum(count(*)) OVER (PARTITION BY measure)
        AS cumulative_share
FROM shift_reports UNPIVOT (
    measure_value FOR measure
        IN (COLUMNS('consults$|conversations$|education$|allied_health|referrals|turned_away|rating'))
)
GROUP BY measure, measure_value
