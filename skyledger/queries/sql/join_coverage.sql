SELECT report_year, report_month, count(*) AS flight_rows,
    count(*) FILTER (origin_airport_matched) AS origin_matched_rows,
    flight_rows - origin_matched_rows AS origin_unmatched_rows,
    count(*) FILTER (dest_airport_matched) AS destination_matched_rows,
    flight_rows - destination_matched_rows AS destination_unmatched_rows,
    count(*) FILTER (origin_airport_matched AND dest_airport_matched) AS both_matched_rows,
    flight_rows - both_matched_rows AS either_unmatched_rows
FROM enriched_flights
GROUP BY report_year, report_month
