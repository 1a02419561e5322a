WITH in_force AS (
    SELECT *, if((report_year, report_month) IN (SELECT (report_year, report_month) FROM flight_records),
        'replaced', 'added') AS action
    FROM checked_reissues
    UNION ALL
    SELECT *, 'kept' FROM checked_records ANTI JOIN flight_reissues USING (report_year, report_month)
)
SELECT report_year, report_month, action, max(raw.source_sha256) AS source_sha256,
    count(*) FILTER (len(reasons) = 0) AS accepted_rows,
    count(*) FILTER (len(reasons) > 0) AS rejected_rows,
    count(DISTINCT coalesce(nullif(trim(cancellation_code, ' '), ''), 'UNKNOWN'))
        FILTER (len(reasons) = 0 AND cancelled) AS cancellation_code_rows
FROM in_force
GROUP BY ALL
