SELECT report_year, report_month, count(*) AS accepted_rows,
    count(*) FILTER ((year(flight_date), month(flight_date)) <> (report_year, report_month)) AS date_outside_period,
    count(*) FILTER (day(flight_date) <> day_of_month) AS wrong_day_of_month,
    count(*) FILTER (isodow(flight_date) <> day_of_week) AS wrong_day_of_week,
    count(dep_delay) FILTER (dep_del15 <> if(dep_delay >= 15, 1, 0)) AS wrong_departure_flag,
    count(arr_delay) FILTER (arr_del15 <> if(arr_delay >= 15, 1, 0)) AS wrong_arrival_flag,
    count(arr_delay) FILTER (arr_delay_minutes <> if(arr_delay > 0, arr_delay, 0)) AS wrong_delay_minutes,
    count(arr_delay) FILTER (cancelled) AS cancelled_with_arrival,
    count(*) FILTER (NOT cancelled AND trim(cancellation_code, ' ') <> '') AS code_without_cancellation,
    count(*) FILTER (NOT cancelled AND NOT diverted AND arr_delay IS NULL) AS missing_arrival
FROM accepted
GROUP BY ALL
