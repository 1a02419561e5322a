WITH offered AS (
    SELECT snapshot_id, feed_id, retrieved_at, source_url, strlen(file_text) AS size_bytes,
        sha256(file_text) AS sha256, coalesce(lines, 0) AS row_count, coalesce(bad_lines, 0) AS bad_rows,
        first_bad_row, CASE WHEN file_text = '' THEN 'empty' WHEN bad_rows > 0 THEN 'malformed' END AS fault
    FROM airport_files
    LEFT JOIN (
        SELECT id, count(*) AS lines, count(*) FILTER (len(fields) <> 14) AS bad_lines,
            min(place) FILTER (len(fields) <> 14) AS first_bad_row
        FROM csv_lines
        WHERE kind = 'airports'
        GROUP BY id
    ) ON id = snapshot_id
)
SELECT snapshot_id, feed_id,
    CASE WHEN fault IS NOT NULL THEN fault
        WHEN row_number() OVER in_turn = 1 THEN 'ingested'
        WHEN [source_url, sha256] = first_value([source_url, sha256]) OVER in_turn THEN 'already_ingested'
        ELSE 'conflict'
    END AS status,
    size_bytes, sha256, row_count, bad_rows, first_bad_row
FROM offered
WINDOW in_turn AS (PARTITION BY feed_id, fault ORDER BY retrieved_at, snapshot_id)
