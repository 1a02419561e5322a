WITH sides AS (
    SELECT *, if(cancelled, NULL, arr_delay >= 15) AS is_late
    FROM (
        SELECT *, false AS is_new FROM checked_records SEMI JOIN flight_reissues USING (report_year, report_month)
        UNION ALL
        SELECT *, true FROM checked_reissues
    )
    WHERE len(reasons) = 0
), counted AS (
    SELECT report_year, report_month, reporting_airline,
        count(*) FILTER (NOT is_new) AS old_scheduled, count(*) FILTER (is_new) AS new_scheduled,
        count(*) FILTER (NOT is_new AND is_late) AS old_delayed, count(*) FILTER (is_new AND is_late) AS new_delayed,
        count(*) FILTER (NOT is_new AND cancelled) AS old_cancelled,
        count(*) FILTER (is_new AND cancelled) AS new_cancelled,
        count(is_late) FILTER (NOT is_new) AS old_results, count(is_late) FILTER (is_new) AS new_results
    FROM sides
    GROUP BY ALL
)
SELECT report_year, report_month, reporting_airline,
    CASE WHEN old_scheduled = 0 THEN 'added'
        WHEN new_scheduled = 0 THEN 'removed'
        WHEN [old_scheduled, old_delayed, old_cancelled, old_results]
            = [new_scheduled, new_delayed, new_cancelled, new_results] THEN 'unchanged'
        ELSE 'changed'
    END AS change,
    old_scheduled, new_scheduled, old_delayed, new_delayed, old_cancelled, new_cancelled,
    old_delayed / nullif(old_results, 0) AS old_delay_rate, new_delayed / nullif(new_results, 0) AS new_delay_rate
FROM counted
