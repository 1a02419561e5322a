SELECT origin, date_trunc('hour', scheduled_at) AS hour_start,
    count(*) AS scheduled_departures,
    count(*) FILTER (cancelled) AS cancelled_departures,
    count(departure) AS departure_result_flights,
    count(*) FILTER (departure >= 15) AS delayed_departures,
    max(departure) AS max_departure_delay_minutes
FROM accepted
WHERE scheduled_at IS NOT NULL
GROUP BY ALL
