WITH forms AS (
    FROM timed_shifts WHERE shift_report_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shift_report_id
        ORDER BY received_at DESC, medical_consults DESC, turned_away DESC, site DESC, shift_report_date DESC, city DESC
    ) = 1
), answers AS (
    SELECT city, site, turned_away, (filed::DATE - DATE '1970-01-01') / 365.25 AS years
    FROM forms WHERE filed IS NOT NULL AND turned_away NOT IN (-1, 999)
)
SELECT if(grouping(site) = 1, 'city', 'site') AS scope, city, site, count(*) AS form_count,
    avg(turned_away) AS mean_turned_away,
    CASE WHEN min(years) < max(years) THEN regr_slope(turned_away, years) END AS change_per_year
FROM answers
GROUP BY GROUPING SETS ((city), (city, site))
