-- The sound data lines, each with the column names of its file.
SELECT l.file_id, l.feed, l.cells, h.names
FROM upload_lines l JOIN upload_headers h USING (file_id)
WHERE l.line_no > 1 AND len(l.cells) = len(h.header)
