WITH judged AS (
    SELECT file_id, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN header IS NULL OR cells IS NULL THEN 'misquoted'
        WHEN len(cells) <> len(header) THEN 'ragged'
        WHEN array_to_string(cells, '') = '' THEN 'empty'
        ELSE 'good' END AS state
    FROM upload_lines LEFT JOIN upload_headers USING (file_id)
)
SELECT file_id, count(*) FILTER (state <> 'header') AS data_lines,
    count(*) FILTER (state = 'misquoted') AS misquoted_lines, count(*) FILTER (state = 'ragged') AS ragged_lines,
    count(*) FILTER (state = 'empty') AS empty_records, count(*) FILTER (state = 'good') AS good_lines,
    CASE WHEN count(state) = 0 THEN 'empty' WHEN repeats IS NOT false THEN 'bad_header'
        WHEN data_lines = 0 THEN 'no_data'
         WHEN misquoted_lines + ragged_lines > 0 THEN 'damaged' ELSE 'ok' END AS verdict
FROM extract_files LEFT JOIN upload_headers USING (file_id) LEFT JOIN judged USING (file_id)
GROUP BY file_id, repeats
