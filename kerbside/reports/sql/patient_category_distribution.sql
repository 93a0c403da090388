SELECT attribute, category, count(*) AS row_count, count(*) / (SELECT count(*) FROM patients) AS share
FROM patients UNPIVOT INCLUDE NULLS (
    category FOR attribute IN (activestatus, alcoholstatus, allergystatus, atsi, gender, pensioner, smokingstatus)
)
GROUP BY attribute, category
