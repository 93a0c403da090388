SELECT scope, city, site, count(*) AS report_count, count(*) FILTER (turned_away > 0) AS affected_reports,
    sum(turned_away)::BIGINT AS total_turned_away, avg(turned_away) AS mean_turned_away
FROM (
    SELECT 'site' AS scope, city, site, turned_away FROM shift_reports
    UNION ALL SELECT 'city', city, NULL, turned_away FROM shift_reports
    UNION ALL SELECT 'all', NULL, NULL, turned_away FROM shift_reports
)
GROUP BY ALL
