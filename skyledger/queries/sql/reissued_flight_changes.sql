WITH issues AS (
    SELECT is_new, report_year, report_month, flight_date, reporting_airline, flight_number, origin, dest,
        crs_dep_time, dep_delay, arr_delay, cancelled, cancellation_code, diverted, distance
    FROM (SELECT *, false AS is_new FROM checked_records UNION ALL SELECT *, true FROM checked_reissues)
    SEMI JOIN flight_reissues USING (report_year, report_month)
    WHERE len(reasons) = 0
), first_issue AS (
    SELECT * EXCLUDE (is_new) FROM issues WHERE NOT is_new
), second_issue AS (
    SELECT * EXCLUDE (is_new) FROM issues WHERE is_new
), differences AS (
    SELECT *, false AS is_new FROM (SELECT * FROM first_issue EXCEPT ALL SELECT * FROM second_issue)
    UNION ALL
    SELECT *, true FROM (SELECT * FROM second_issue EXCEPT ALL SELECT * FROM first_issue)
)
SELECT report_year, report_month, flight_date, reporting_airline, flight_number, origin, dest,
    count(*) FILTER (NOT is_new) AS withdrawn_rows, count(*) FILTER (is_new) AS new_rows,
    CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'corrected' ELSE 'removed' END AS change,
    if(change = 'corrected', concat_ws(',',
        if(count(DISTINCT [crs_dep_time]) > 1, 'crs_dep_time', NULL),
        if(count(DISTINCT [dep_delay]) > 1, 'dep_delay', NULL),
        if(count(DISTINCT [arr_delay]) > 1, 'arr_delay', NULL),
        if(count(DISTINCT [cancelled]) > 1, 'cancelled', NULL),
        if(count(DISTINCT [cancellation_code]) > 1, 'cancellation_code', NULL),
        if(count(DISTINCT [diverted]) > 1, 'diverted', NULL),
        if(count(DISTINCT [distance]) > 1, 'distance', NULL)
    ), NULL) AS changed_fields
FROM differences
GROUP BY report_year, report_month, flight_date, reporting_airline, flight_number, origin, dest
