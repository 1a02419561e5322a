WITH codes AS (
    SELECT airport, count(*) FILTER (is_origin) AS origin_flights,
        count(*) FILTER (NOT is_origin) AS destination_flights,
        count(DISTINCT (report_year, report_month)) AS periods_seen,
        translate(trim(airport, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied
    FROM (SELECT *, unnest([origin, dest]) AS airport, unnest([true, false]) AS is_origin FROM accepted)
    WHERE airport NOT IN (SELECT iata FROM lookup)
    GROUP BY airport
)
SELECT * EXCLUDE (tidied),
    CASE WHEN tidied IN (SELECT iata FROM lookup) THEN 'spelling'
        WHEN tidied IN (SELECT iata FROM airports_accepted) THEN 'ambiguous'
        WHEN tidied IN (
            SELECT translate(iata, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') FROM checked_airports
        ) THEN 'rejected_airport'
        ELSE 'not_listed'
    END AS cause
FROM codes
