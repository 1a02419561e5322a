SELECT filter_id, reporting_airline,
    count(*) AS scheduled_flights,
    count(arrival) AS arrival_result_flights,
    count(*) FILTER (arrival >= 15) AS delayed_flights,
    count(*) FILTER (cancelled) AS cancelled_flights,
    avg((arrival >= 15)::INTEGER) AS arrival_delay_rate,
    avg(cancelled::INTEGER) AS cancellation_rate,
    avg(arrival) AS average_arrival_delay_minutes
FROM selected_periods
JOIN accepted USING (report_year, report_month)
WHERE coalesce(only_carrier = reporting_airline, true)
GROUP BY ALL
