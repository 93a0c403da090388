SELECT grain, date_trunc(grain, filed)::DATE AS period_start, count(*) AS row_count,
    count(DISTINCT shift_report_id) AS report_count, count(DISTINCT site) AS site_count
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM timed_shifts)
GROUP BY ALL
