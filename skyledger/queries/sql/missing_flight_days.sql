-- Every day of each carrier's months is listed, and the days without flights are grouped into runs.
WITH carriers AS (
    SELECT report_year, report_month, reporting_airline, make_date(report_year, report_month, 1) AS month_start,
        coalesce(list(day(flight_date)) FILTER (date_trunc('month', flight_date) = month_start), []) AS flown
    FROM accepted
    GROUP BY report_year, report_month, reporting_airline
), silent AS (
    SELECT *, day - row_number() OVER (PARTITION BY month_start, reporting_airline ORDER BY day) AS run
    FROM (
        SELECT * EXCLUDE (flown), len(flown) / nullif(list_unique(flown), 0) AS usual_daily_flights,
            unnest(list_filter(generate_series(1, day(last_day(month_start))), lambda d: d NOT IN flown)) AS day
        FROM carriers
    )
)
SELECT report_year, report_month, reporting_airline, min(day)::INTEGER AS first_missing_day,
    max(day)::INTEGER AS last_missing_day, count(*)::INTEGER AS missing_days,
    max(day) = day(last_day(month_start)) AS reaches_month_end, usual_daily_flights
FROM silent
GROUP BY report_year, report_month, reporting_airline, month_start, usual_daily_flights, run
