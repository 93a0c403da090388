WITH cells AS MATERIALIZED (
    FROM (
        SELECT row_number() OVER () AS record,
            activestatus, alcoholstatus, allergystatus, atsi, gender, pensioner, smokingstatus
        FROM patients
    ) UNPIVOT (v FOR name IN (COLUMNS(* EXCLUDE (record))))
), observed AS (
    SELECT a.name AS column_x, b.name AS column_y, lower(trim(a.v, ' ')) AS x, lower(trim(b.v, ' ')) AS y, count(*) AS n
    FROM cells a JOIN cells b ON a.record = b.record AND a.name < b.name
    WHERE x <> '' AND y <> ''
    GROUP BY ALL
), grid AS (
    SELECT column_x, column_y, x, y, coalesce(n, 0) AS n, with_x * with_y / total AS expected
    FROM (SELECT column_x, column_y, sum(n) AS total FROM observed GROUP BY ALL)
    JOIN (SELECT column_x, column_y, x, sum(n) AS with_x FROM observed GROUP BY ALL) USING (column_x, column_y)
    JOIN (SELECT column_x, column_y, y, sum(n) AS with_y FROM observed GROUP BY ALL) USING (column_x, column_y)
    LEFT JOIN observed USING (column_x, column_y, x, y)
)
SELECT column_x, column_y, sum(n)::BIGINT AS pair_count,
    sqrt(sum((n - expected) ** 2 / expected) / sum(n) / nullif(least(count(DISTINCT x), count(DISTINCT y)) - 1, 0))
        AS cramers_v
FROM grid
GROUP BY column_x, column_y
