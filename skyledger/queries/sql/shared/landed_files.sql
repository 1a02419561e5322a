-- The flight file that each feed lands for a period.
SELECT file_id, feed_id, report_year, report_month, file.sha256, file.row_count
FROM source_manifest AS file
JOIN ingest_flight_files USING (feed_id, report_year, report_month, delivered_at)
WHERE status = 'ingested'
