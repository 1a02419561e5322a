SELECT report_year, report_month, origin, dest AS destination,
    o.airport_name AS origin_airport_name, d.airport_name AS destination_airport_name,
    o.latitude AS origin_latitude, o.longitude AS origin_longitude,
    d.latitude AS destination_latitude, d.longitude AS destination_longitude,
    count(*) AS scheduled_flights,
    count(*) FILTER (NOT cancelled) AS operated_flights,
    count(arrival) AS arrival_result_flights,
    count(*) FILTER (arrival >= 15) AS delayed_flights,
    count(*) FILTER (cancelled) AS cancelled_flights,
    avg(arrival) AS average_arrival_delay_minutes,
    avg(distance) AS average_distance_miles,
    avg((arrival >= 15)::INTEGER) AS arrival_delay_rate,
    avg(cancelled::INTEGER) AS cancellation_rate
FROM accepted
LEFT JOIN lookup AS o ON o.iata = origin
LEFT JOIN lookup AS d ON d.iata = dest
GROUP BY ALL
