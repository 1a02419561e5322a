WITH leaving AS (
    SELECT report_year, report_month, origin AS airport, count(*) AS scheduled,
        count(*) FILTER (cancelled) AS called_off, count(departure) AS results,
        count(*) FILTER (departure >= 15) AS late, avg(departure) AS mean
    FROM accepted
    GROUP BY ALL
), arriving AS (
    SELECT report_year, report_month, dest AS airport, count(*) AS scheduled,
        count(*) FILTER (cancelled) AS called_off, count(arrival) AS results,
        count(*) FILTER (arrival >= 15) AS late, avg(arrival) AS mean
    FROM accepted
    GROUP BY ALL
)
SELECT report_year, report_month, airport, airport_name, latitude, longitude,
    coalesce(l.scheduled, 0) AS scheduled_departures,
    coalesce(l.scheduled - l.called_off, 0) AS operated_departures,
    coalesce(l.results, 0) AS departure_result_flights,
    coalesce(l.late, 0) AS delayed_departures,
    coalesce(l.called_off, 0) AS cancelled_departures,
    coalesce(a.scheduled, 0) AS scheduled_arrivals,
    coalesce(a.scheduled - a.called_off, 0) AS operated_arrivals,
    coalesce(a.results, 0) AS arrival_result_flights,
    coalesce(a.late, 0) AS delayed_arrivals,
    coalesce(a.called_off, 0) AS cancelled_arrivals,
    l.mean AS average_departure_delay_minutes,
    a.mean AS average_arrival_delay_minutes,
    l.late / nullif(l.results, 0) AS departure_delay_rate,
    a.late / nullif(a.results, 0) AS arrival_delay_rate,
    l.called_off / l.scheduled AS departure_cancellation_rate,
    a.called_off / a.scheduled AS arrival_cancellation_rate
FROM leaving AS l
FULL JOIN arriving AS a USING (report_year, report_month, airport)
LEFT JOIN lookup ON iata = airport
