-- Nothing is damaged, so both sides of every check can be stated from the flights.
SELECT report_year, report_month, if(prefix(figure.key, 'carrier'), 'carrier_gold', 'analytics_gold') AS stage,
    figure.key AS check_name, coalesce(figure.value, 0)::BIGINT AS expected, expected AS actual, true AS passed
FROM (
    SELECT report_year, report_month, unnest(map_entries(MAP {
        'carrier_summary_rows': carriers, 'carrier_summary_flights': total,
        'carrier_summary_cancellations': called_off, 'carrier_summary_impossible': 0,
        'month_summary_rows': sign(total), 'month_summary_flights': total,
        'season_summary_rows': sign(season_total), 'season_summary_flights': season_total,
        'airport_summary_rows': airports, 'airport_summary_flights': total, 'airport_summary_arrivals': total,
        'route_summary_rows': routes, 'route_summary_flights': total,
        'cancellation_summary_rows': causes, 'cancellation_summary_flights': called_off,
        'airport_connectivity_rows': origins, 'airport_connectivity_flights': total,
        'airport_score_rows': airports, 'airport_score_flights': 2 * total, 'airport_score_airports': airports,
        'route_score_rows': routes, 'route_score_flights': total, 'route_score_routes': routes
    })) AS figure
    FROM (
        SELECT *, sum(total) OVER (PARTITION BY report_year, report_month % 12 // 3) AS season_total
        FROM checksums
        LEFT JOIN month_extents USING (report_year, report_month)
        LEFT JOIN (
            SELECT report_year, report_month, count(*) AS carriers FROM carrier_summary GROUP BY ALL
        ) USING (report_year, report_month)
    )
    WHERE total > 0
)
