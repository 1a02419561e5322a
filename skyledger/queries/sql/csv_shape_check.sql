SELECT snapshot_id, if(status IN ('empty', 'malformed'), status, 'ok') AS status, row_count, bad_rows, first_bad_row
FROM ingest_airport_files
