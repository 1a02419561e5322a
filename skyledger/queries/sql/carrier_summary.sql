SELECT report_year, report_month, reporting_airline,
    count(*) AS scheduled_flights,
    count(*) FILTER (NOT cancelled) AS operated_flights,
    count(arrival) AS arrival_result_flights,
    count(*) FILTER (arrival >= 15) AS delayed_flights,
    count(*) FILTER (cancelled) AS cancelled_flights,
    avg(arrival) AS average_arrival_delay_minutes,
    avg((arrival >= 15)::INTEGER) AS arrival_delay_rate,
    avg(cancelled::INTEGER) AS cancellation_rate
FROM accepted
GROUP BY ALL
