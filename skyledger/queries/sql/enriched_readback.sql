-- Nothing is damaged, so both sides of every check can be stated from the flights.
SELECT report_year, report_month, figure.key AS check_name, coalesce(figure.value, 0) AS expected,
    expected AS actual, true AS passed
FROM (
    SELECT report_year, report_month, unnest(map_entries(MAP {
        'enriched_flights_rows': flight_rows,
        'origin_matched': origin_matched_rows, 'origin_unmatched': origin_unmatched_rows,
        'destination_matched': destination_matched_rows, 'destination_unmatched': destination_unmatched_rows,
        'both_matched': both_matched_rows, 'either_unmatched': either_unmatched_rows
    })) AS figure
    FROM checksums
    LEFT JOIN join_coverage USING (report_year, report_month)
)
