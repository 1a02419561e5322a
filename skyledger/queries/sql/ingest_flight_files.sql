WITH offered AS (
    SELECT f.feed_id, f.report_year, f.report_month, f.delivered_at,
        if(count(m.file_id) = 1, any_value(m) FILTER (m.size_bytes > 0), NULL) AS file,
        CASE WHEN count(m.file_id) = 0 THEN 'missing'
            WHEN count(m.file_id) > 1 THEN 'ambiguous'
            WHEN max(m.size_bytes) = 0 THEN 'empty'
            WHEN bool_or(f.expected_rows <> m.row_count) THEN 'row_count_mismatch'
        END AS fault
    FROM flight_files AS f
    LEFT JOIN source_manifest AS m ON m.file_id = f.file_id
    GROUP BY ALL
)
SELECT feed_id, report_year, report_month, delivered_at,
    CASE WHEN fault IS NOT NULL THEN fault
        WHEN row_number() OVER in_turn = 1 THEN 'ingested'
        WHEN [file.file_name, file.sha256] = first_value([file.file_name, file.sha256]) OVER in_turn
            THEN 'already_ingested'
        ELSE 'conflict'
    END AS status,
    file.file_name AS source_file_name, file.size_bytes, file.sha256, file.row_count
FROM offered
WINDOW in_turn AS (PARTITION BY feed_id, report_year, report_month, fault ORDER BY delivered_at)
