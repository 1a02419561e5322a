WITH RECURSIVE links AS (
    SELECT DISTINCT report_year, report_month, reporting_airline,
        unnest([origin, dest]) AS airport, unnest([dest, origin]) AS neighbour
    FROM accepted
    WHERE NOT cancelled
), reached AS (
    SELECT report_year, report_month, reporting_airline, airport, airport AS start FROM links
    UNION
    SELECT report_year, report_month, reporting_airline, neighbour, start
    FROM reached
    JOIN links USING (report_year, report_month, reporting_airline, airport)
    WHERE start < neighbour
)
SELECT report_year, report_month, reporting_airline, airport, min(start) AS component,
    count(*) OVER (PARTITION BY report_year, report_month, reporting_airline, component) AS component_airports
FROM reached
GROUP BY report_year, report_month, reporting_airline, airport
