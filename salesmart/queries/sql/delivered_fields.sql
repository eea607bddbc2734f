-- The data lines of the archive, split into fields and padded with empty ones.
SELECT feed, file_path, drop_date, string_split(line_text || ',,,,,,,,', ',') AS f
FROM feed_lines
WHERE line_no <> 1 AND line_text <> ''
