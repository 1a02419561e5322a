SELECT flight_date, reporting_airline, flight_number, origin, dest, count(*) AS copies,
    count(DISTINCT (report_year, report_month)) AS periods_seen,
    count(DISTINCT (dep_delay, arr_delay, cancelled, diverted)) AS distinct_outcomes
FROM accepted
GROUP BY ALL
HAVING count(*) > 1
