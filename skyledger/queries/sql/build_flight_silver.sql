SELECT report_year, report_month, max(raw.source_sha256) AS source_sha256, count(*) AS input_rows,
    count(*) FILTER (len(reasons) = 0) AS accepted_rows,
    count(*) FILTER (len(reasons) > 0) AS rejected_rows,
    count(*) FILTER (len(reasons) = 0 AND cancelled) AS cancelled_rows,
    count(*) FILTER (len(reasons) = 0 AND diverted) AS diverted_rows
FROM checked_records
GROUP BY ALL
