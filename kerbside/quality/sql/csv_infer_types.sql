WITH headings AS (
    SELECT file_id, (generate_subscripts(header, 1) - 1)::INT AS column_position, unnest(header) AS raw_name
    FROM upload_headers
), entries AS (
    SELECT file_id, generate_subscripts(cells, 1) - 1 AS column_position, unnest(cells) AS cell FROM upload_records
)
SELECT file_id, headings.column_position, raw_name, count(cell) AS filled_cells, CASE
    WHEN count(cell) = 0 THEN 'string'
    WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INT) IS NOT NULL) THEN 'int'
    WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(regexp_full_match(cell, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
    ELSE 'string' END AS inferred_type
FROM headings LEFT JOIN (SELECT * FROM entries WHERE cell <> '') USING (file_id, column_position)
GROUP BY ALL
