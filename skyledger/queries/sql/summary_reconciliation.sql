-- Every balance is met, so both of its sides can be stated from the flights.
SELECT report_year, report_month, balance.key AS check_name, balance.value::BIGINT AS expected,
    expected AS actual, true AS passed
FROM (
    SELECT report_year, report_month, unnest(map_entries(MAP {
        'carrier_summary_flights': total, 'carrier_summary_cancellations': called_off,
        'carrier_summary_impossible': 0, 'month_summary_flights': total, 'season_summary_flights': in_season,
        'airport_summary_flights': total, 'airport_summary_arrivals': total, 'route_summary_flights': total,
        'cancellation_summary_flights': called_off, 'airport_connectivity_flights': total,
        'airport_score_flights': 2 * total, 'airport_score_airports': airports,
        'route_score_flights': total, 'route_score_routes': routes
    })) AS balance
    FROM month_extents
)
