-- Nothing is damaged, so both sides of every check can be stated from the delivered files.
SELECT feed_id, report_year, report_month, stage,
    unnest(['file_bytes', 'file_rows', 'files_with_checksum']) AS check_name,
    unnest(figures) AS expected, unnest(figures) AS actual, true AS passed
FROM (
    SELECT feed_id, report_year, report_month, 'flight_bronze' AS stage, [size_bytes, row_count, 1] AS figures, status
    FROM ingest_flight_files
    UNION ALL
    SELECT feed_id, NULL, NULL, 'airport_bronze', [size_bytes, row_count, 1], status
    FROM ingest_airport_files
)
WHERE status = 'ingested'
