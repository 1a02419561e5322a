-- How many rows each issue of a month gives in each dataset. A season counts as one row of each of its months.
WITH issues AS (
    SELECT *, false AS is_reissue, len(reasons) = 0 AS is_accepted FROM checked_records
    UNION ALL
    SELECT *, true, len(reasons) = 0 FROM checked_reissues
), counted AS (
    SELECT is_reissue, report_year, report_month, max(raw.source_sha256) AS source_sha256,
        count(*) FILTER (is_accepted) AS accepted_rows,
        count(*) FILTER (NOT is_accepted) AS rejected_rows,
        count(DISTINCT reporting_airline) FILTER (is_accepted) AS carriers,
        len(list_distinct(flatten(list([origin, dest]) FILTER (is_accepted)))) AS airports,
        count(DISTINCT origin) FILTER (is_accepted) AS origins,
        count(DISTINCT (origin, dest)) FILTER (is_accepted) AS routes,
        count(DISTINCT coalesce(nullif(trim(cancellation_code, ' '), ''), 'UNKNOWN'))
            FILTER (is_accepted AND cancelled) AS causes
    FROM issues
    GROUP BY is_reissue, report_year, report_month
)
SELECT * EXCLUDE (figure), figure.key AS dataset, coalesce(figure.value, 0)::BIGINT AS stored_rows
FROM (
    SELECT is_reissue, report_year, report_month, source_sha256, accepted_rows, unnest(map_entries(MAP {
        'flights': accepted_rows, 'rejected_flights': rejected_rows, 'enriched_flights': accepted_rows,
        'carrier_summary': carriers, 'month_summary': sign(accepted_rows), 'season_summary': sign(accepted_rows),
        'airport_summary': airports, 'airport_score': airports, 'airport_connectivity': origins,
        'route_summary': routes, 'route_score': routes, 'cancellation_summary': causes
    })) AS figure
    FROM counted
)
