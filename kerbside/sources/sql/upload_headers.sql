-- One row per file with a well-quoted header.
SELECT *, len(list_filter(names, lambda n: n <> '')) > len(list_distinct(list_filter(names, lambda n: n <> '')))
    AS repeats
FROM (
    SELECT file_id, feed, received_at, cells AS header,
        list_transform(cells, lambda cell: regexp_replace(lower(cell), '[^a-z0-9]', '_', 'g')) AS names
    FROM upload_lines
    WHERE line_no = 1 AND cells IS NOT NULL
)
