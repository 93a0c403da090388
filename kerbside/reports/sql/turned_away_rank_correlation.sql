WITH cells AS (
    SELECT measure, x, turned_away AS y
    FROM shift_reports UNPIVOT INCLUDE NULLS (
        x FOR measure IN (COLUMNS('_count$|consults$|conversations$|education$|allied_health|referrals|rating'))
    )
), ranked AS (
    SELECT measure,
        rank() OVER (PARTITION BY measure ORDER BY x) + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS rank_x,
        rank() OVER (PARTITION BY measure ORDER BY y) + (count(*) OVER (PARTITION BY measure, y) - 1) / 2 AS rank_y
    FROM cells
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT measure, count(rank_x) AS pair_count,
    CASE WHEN min(rank_x) < max(rank_x) AND min(rank_y) < max(rank_y) THEN corr(rank_x, rank_y) END AS correlation
FROM (SELECT DISTINCT measure FROM cells) LEFT JOIN ranked USING (measure)
GROUP BY measure
