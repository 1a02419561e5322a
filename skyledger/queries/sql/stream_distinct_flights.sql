SELECT report_year, report_month, reporting_airline, count(*) AS distinct_flights,
    count(*) FILTER (is_cancelled) AS cancelled_flights, count(*) FILTER (arrival >= 15) AS delayed_flights
FROM (SELECT DISTINCT raw.* EXCLUDE (source_sha256), cancelled AS is_cancelled, arrival FROM accepted)
GROUP BY ALL
