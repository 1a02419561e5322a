-- Accepted flights. arrival and departure hold the delay of a result, and are null otherwise.
SELECT *,
    if(cancelled, NULL, arr_delay) AS arrival,
    if(cancelled, NULL, dep_delay) AS departure,
    ['winter', 'spring', 'summer', 'autumn'][report_month % 12 // 3 + 1] AS season,
    coalesce(nullif(trim(cancellation_code, ' '), ''), 'UNKNOWN') AS cause,
    CASE WHEN regexp_full_match(crs_dep_time, '\d\d[0-5]\d') AND crs_dep_time <= '2400'
        THEN flight_date + to_hours(try_cast(crs_dep_time[:2] AS INTEGER))
            + to_minutes(try_cast(crs_dep_time[3:] AS INTEGER))
    END AS scheduled_at
FROM checked_records
WHERE len(reasons) = 0
