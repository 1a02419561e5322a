SELECT report_year, report_month, flight_source_sha256, airport_source_sha256,
    (SELECT count(*) FROM airports_accepted) AS airport_reference_rows,
    scheduled_flights AS input_flight_rows, flight_rows AS output_flight_rows,
    origin_matched_rows, origin_unmatched_rows, destination_matched_rows, destination_unmatched_rows,
    both_matched_rows, either_unmatched_rows,
    (SELECT count(*) = count(DISTINCT iata) FROM airports_accepted) AS published
FROM join_coverage
JOIN month_summary USING (report_year, report_month)
JOIN checksums USING (report_year, report_month)
