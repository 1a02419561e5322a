SELECT origin, day_of_week, coalesce(nullif(trim(dep_time_blk, ' '), ''), 'UNKNOWN') AS time_block,
    count(*) AS scheduled_departures,
    count(*) FILTER (cancelled) AS cancelled_departures,
    count(departure) AS departure_result_flights,
    count(*) FILTER (departure >= 15) AS delayed_departures,
    avg(departure) AS average_departure_delay_minutes,
    avg((departure >= 15)::INTEGER) AS departure_delay_rate
FROM accepted
GROUP BY ALL
