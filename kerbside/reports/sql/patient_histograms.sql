WITH cells AS (
    SELECT attribute, v,
        CASE WHEN attribute = 'smoking1yrconsumption' THEN 1000
            WHEN attribute LIKE '%consumption' THEN 5 ELSE 1 END AS width
    FROM patients UNPIVOT (v FOR attribute IN (COLUMNS('consumption$|^allergycount$|mth$')))
)
SELECT attribute, floor(v / width)::BIGINT * width AS bin_start, (floor(v / width)::BIGINT + 1) * width AS bin_end,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
FROM cells
GROUP BY 1, 2, 3
