SELECT attribute, category, count(*) AS row_count,
    (row_number() OVER (PARTITION BY attribute ORDER BY category IS NULL, count(*) DESC, category) - 1)::INT
        AS category_index
FROM patients UNPIVOT INCLUDE NULLS (
    category FOR attribute IN (activestatus, alcoholstatus, allergystatus, atsi, gender, pensioner, smokingstatus)
)
GROUP BY attribute, category
