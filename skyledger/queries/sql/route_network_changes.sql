WITH steps AS (
    SELECT report_year, report_month, row_number() OVER (ORDER BY report_year, report_month) AS step
    FROM month_summary
), served AS (
    SELECT step, reporting_airline, origin, dest AS destination, count(*) AS total
    FROM accepted
    JOIN steps USING (report_year, report_month)
    GROUP BY ALL
)
SELECT report_year, report_month, reporting_airline, origin, destination,
    if(earlier.total IS NULL, 'opened', 'dropped') AS change, coalesce(later.total, earlier.total) AS scheduled_flights
FROM served AS later
FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM served) AS earlier
    USING (step, reporting_airline, origin, destination)
JOIN steps USING (step)
WHERE step > 1 AND (later.total IS NULL OR earlier.total IS NULL)
