SELECT filter_id, origin, destination, origin_latitude, origin_longitude, destination_latitude,
    destination_longitude, sum(scheduled_flights)::BIGINT AS scheduled_flights
FROM selected_periods
JOIN route_summary USING (report_year, report_month)
WHERE CASE
    WHEN only_route IS NOT NULL THEN only_route = origin || '|' || destination AND NOT contains(origin, '|')
    ELSE coalesce(only_airport IN (origin, destination), true)
END
GROUP BY ALL
