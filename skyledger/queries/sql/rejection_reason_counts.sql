SELECT report_year, report_month, reason, count(*) AS rejected_rows,
    count(*) FILTER (is_sole) AS sole_reason_rows
FROM (SELECT report_year, report_month, unnest(reasons) AS reason, len(reasons) = 1 AS is_sole FROM checked_records)
GROUP BY ALL
