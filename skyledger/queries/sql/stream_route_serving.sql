SELECT report_year, report_month, origin, destination, origin_airport_name, destination_airport_name,
    scheduled_flights, arrival_result_flights, delayed_flights, cancelled_flights, arrival_delay_rate
FROM route_summary
