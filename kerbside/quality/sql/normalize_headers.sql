WITH named AS (
    SELECT file_id, column_position, raw_name,
        CASE WHEN name = '' THEN '_c' || column_position ELSE name END AS column_name
    FROM (
        SELECT file_id, (generate_subscripts(header, 1) - 1)::INT AS column_position,
            unnest(header) AS raw_name, unnest(names) AS name
        FROM upload_headers
    )
)
SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides FROM named
