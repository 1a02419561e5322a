SELECT report_year, report_month, origin AS airport, airport_name, latitude, longitude,
    count(*) AS scheduled_departures,
    count(*) FILTER (NOT cancelled) AS operated_departures,
    count(DISTINCT dest) AS unique_destinations,
    count(DISTINCT reporting_airline) AS unique_carriers
FROM accepted
LEFT JOIN lookup ON iata = origin
GROUP BY ALL
