SELECT filter_id, airport, coalesce(airport_name, airport) AS airport_name,
    sum(scheduled_arrivals)::BIGINT AS scheduled_arrivals,
    sum(delayed_arrivals) / nullif(sum(arrival_result_flights), 0) AS arrival_delay_rate,
    sum(cancelled_arrivals) / nullif(sum(scheduled_arrivals), 0) AS arrival_cancellation_rate
FROM selected_periods
JOIN airport_summary USING (report_year, report_month)
WHERE coalesce(only_airport = airport, true)
GROUP BY ALL
