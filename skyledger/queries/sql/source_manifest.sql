SELECT file_id, feed_id, report_year, report_month, delivered_at, file_name,
    strlen(file_text) AS size_bytes, sha256(file_text) AS sha256,
    len(string_split(regexp_replace(file_text, '\n$', ''), chr(10))) - 1 AS row_count
FROM flight_files
WHERE suffix(file_name, '.csv')
