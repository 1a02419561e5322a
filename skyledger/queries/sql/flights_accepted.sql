SELECT report_year, report_month, day_of_month, day_of_week, flight_date,
    reporting_airline, dot_id, flight_number, origin_airport_id, origin, origin_city_name, origin_state,
    dest_airport_id, dest, dest_city_name, dest_state, crs_dep_time, dep_time_blk, dep_delay, dep_del15,
    arr_delay, arr_delay_minutes, arr_del15, cancelled, cancellation_code, diverted, flights, distance
FROM accepted
