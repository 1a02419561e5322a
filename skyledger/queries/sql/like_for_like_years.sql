WITH common AS (
    SELECT report_year AS compared_year, report_month,
        (count(*) OVER (PARTITION BY report_year))::INTEGER AS common_months
    FROM month_summary
    WHERE (report_year - 1, report_month) IN (SELECT (report_year, report_month) FROM month_summary)
), compared AS (
    SELECT *, report_year = compared_year AS is_current
    FROM common
    JOIN accepted USING (report_month)
    WHERE compared_year - report_year IN (0, 1)
)
SELECT compared_year AS report_year, reporting_airline, common_months,
    count(*) FILTER (is_current) AS scheduled_flights,
    count(*) FILTER (NOT is_current) AS previous_scheduled_flights,
    avg((arrival >= 15)::INTEGER) FILTER (is_current) AS arrival_delay_rate,
    avg((arrival >= 15)::INTEGER) FILTER (NOT is_current) AS previous_arrival_delay_rate,
    avg(cancelled::INTEGER) FILTER (is_current) AS cancellation_rate,
    avg(cancelled::INTEGER) FILTER (NOT is_current) AS previous_cancellation_rate
FROM compared
GROUP BY compared_year, reporting_airline, common_months
