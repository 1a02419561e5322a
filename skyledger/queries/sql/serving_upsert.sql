WITH issues AS (
    SELECT *, max(raw.source_sha256) OVER (PARTITION BY issue, report_year, report_month) AS checksum
    FROM (SELECT *, 1 AS issue FROM checked_records UNION ALL SELECT *, 2 FROM checked_reissues)
), loaded AS (
    SELECT issue, report_year, report_month, origin, dest AS destination, {
        'scheduled_flights': count(*),
        'delayed_flights': count(*) FILTER (NOT cancelled AND arr_delay >= 15),
        'cancelled_flights': count(*) FILTER (cancelled),
        'flight_source_sha256': max(checksum)
    } AS body
    FROM issues
    WHERE len(reasons) = 0
    GROUP BY ALL
), merged AS (
    SELECT report_year, report_month, origin, destination,
        CASE WHEN count(*) = 2 THEN 'replaced'
            WHEN max(issue) = 2 THEN 'inserted'
            WHEN bool_or(in_scope) THEN 'deleted'
            ELSE 'kept'
        END AS action,
        if(action = 'deleted', NULL, arg_max(body, issue)) AS served
    FROM loaded
    LEFT JOIN (SELECT DISTINCT report_year, report_month, true AS in_scope FROM flight_reissues)
        USING (report_year, report_month)
    GROUP BY report_year, report_month, origin, destination
)
SELECT * EXCLUDE (served), served.* FROM merged
