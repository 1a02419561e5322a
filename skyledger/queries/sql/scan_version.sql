SELECT report_year, report_month, flight_source_sha256, flight_date, reporting_airline, flight_number,
    origin, dest, dep_delay, arr_delay, cancelled, diverted
FROM checked_reissues
JOIN (
    SELECT report_year, report_month, source_sha256 AS flight_source_sha256
    FROM flight_reissues
    ORDER BY ALL DESC
    LIMIT 1
) USING (report_year, report_month)
WHERE len(reasons) = 0
