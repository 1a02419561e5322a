SELECT report_year, report_month, coalesce(reasons[1], 'accepted') AS outcome, count(*) AS stored_rows
FROM checked_records
GROUP BY ALL
