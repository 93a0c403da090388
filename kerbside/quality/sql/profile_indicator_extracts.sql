WITH cells AS (
    SELECT feed, 'patientid' AS column_name, patientid AS number, patientid::VARCHAR AS text FROM indicator_rows
    UNION ALL SELECT feed, 'patientlinkid', patientlinkid, patientlinkid::VARCHAR FROM indicator_rows
    UNION ALL SELECT feed, lower(kind) || '_indicator_name', NULL, name FROM indicator_rows
    UNION ALL SELECT feed, lower(kind) || '_indicator_value', value, value::VARCHAR FROM indicator_rows
), counts AS (
    SELECT *, count(text) AS filled, count(*) - count(text) AS missing FROM cells GROUP BY ALL
)
SELECT feed AS table_name, column_name, sum(filled)::BIGINT AS non_null, sum(missing)::BIGINT AS null_count,
    count(text) AS distinct_values, first(text ORDER BY number, text) AS min_value,
    first(text ORDER BY number DESC, text DESC) AS max_value,
    first(text ORDER BY filled DESC, number, text) AS top_value, max(filled) AS top_count
FROM counts
GROUP BY ALL
