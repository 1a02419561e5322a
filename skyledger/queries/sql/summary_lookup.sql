SELECT filter_id,
    (row_number() OVER (PARTITION BY filter_id ORDER BY report_year, report_month, airport))::INTEGER AS sort_order,
    report_year, report_month, airport, airport_name, scheduled_departures, scheduled_arrivals, arrival_delay_rate
FROM selected_periods
JOIN airport_summary USING (report_year, report_month)
WHERE coalesce(only_airport = airport, true)
QUALIFY sort_order <= 10000
