SELECT feed, column_name, count(DISTINCT file_id) AS file_count,
    count(DISTINCT file_id) / (SELECT count(*) FROM upload_headers h WHERE h.feed = cells.feed) AS file_share,
    count(DISTINCT raw_name) AS spellings, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT *, unnest(header) AS raw_name, unnest(names) AS column_name FROM upload_headers) cells
WHERE raw_name <> ''
GROUP BY feed, column_name
