-- How many flights, airports, routes and cancellation causes each loaded month has.
SELECT report_year, report_month, count(*) AS total, count(*) FILTER (cancelled) AS called_off,
    (sum(count(*)) OVER (PARTITION BY report_year, season))::BIGINT AS in_season,
    len(list_distinct(list(origin) || list(dest))) AS airports, count(DISTINCT origin) AS origins,
    count(DISTINCT (origin, dest)) AS routes, count(DISTINCT cause) FILTER (cancelled) AS causes
FROM accepted
GROUP BY report_year, report_month, season
