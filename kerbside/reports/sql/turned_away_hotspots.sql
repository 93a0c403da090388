WITH sites AS (
    SELECT city, date_trunc('month', filed)::DATE AS month_start, site, sum(turned_away)::BIGINT AS total_turned_away
    FROM timed_shifts
    WHERE city IS NOT NULL AND site IS NOT NULL AND turned_away > 0 AND filed IS NOT NULL
    GROUP BY ALL
)
SELECT city, month_start,
    row_number() OVER (PARTITION BY city, month_start ORDER BY total_turned_away DESC, site)::INT AS place,
    site, total_turned_away,
        total_turned_away / sum(total_turned_away) OVER (PARTITION BY city, month_start) AS city_share
FROM sites
QUALIFY place <= 3
