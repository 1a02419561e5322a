WITH counted AS (
    SELECT feed_id, file.report_year, file.report_month, sha256, row_count, header.status AS header_status,
        count(reasons) AS input_rows,
        count(*) FILTER (len(reasons) = 0) AS accepted_rows,
        count(*) FILTER (len(reasons) > 0) AS rejected_rows,
        count(*) FILTER (len(reasons) = 0 AND cancelled) AS cancelled_rows,
        count(*) FILTER (len(reasons) = 0 AND diverted) AS diverted_rows
    FROM landed_files AS file
    JOIN source_contract_check AS header USING (file_id)
    LEFT JOIN checked_file_rows ON raw.file_id = file.file_id
    GROUP BY ALL
), judged AS (
    SELECT *, if(header_status <> 'ok', header_status, if(input_rows = row_count, 'written', 'row_count_mismatch'))
        AS status
    FROM counted
)
SELECT feed_id, report_year, report_month, sha256 AS source_sha256, status,
    if(status = 'written', COLUMNS('_rows$'), NULL)
FROM judged
