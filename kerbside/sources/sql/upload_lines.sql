-- The non-empty lines of all uploaded files; line 1 is the header. The cells of a misquoted line are null.
WITH split AS (
    SELECT file_id, feed, received_at,
        list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'), lambda l: l <> '')
            AS lines
    FROM extract_files
), numbered AS (
    SELECT file_id, feed, received_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
)
SELECT *,
    CASE WHEN regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda cell: CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
    ) END AS cells
FROM numbered
