SELECT filter_id, 'kpis' AS panel,
    unnest(['scheduled_flights', 'arrival_delay_rate', 'cancellation_rate', 'average_arrival_delay_minutes']) AS item,
    unnest([scheduled_flights, arrival_delay_rate, cancellation_rate, average_arrival_delay_minutes]) AS value
FROM period_kpis
UNION ALL
SELECT filter_id, 'carriers', reporting_airline, arrival_delay_rate FROM carrier_performance
UNION ALL
SELECT filter_id, 'cancellations', reason_label, cancelled_flights FROM cancellation_reasons
UNION ALL
SELECT filter_id, 'airports', airport, arrival_delay_rate FROM busiest_airports
UNION ALL
SELECT filter_id, 'routes', origin || '|' || destination, scheduled_flights FROM busiest_routes
UNION ALL
SELECT unnest((SELECT list(filter_id) FROM dashboard_filters)), 'trend',
    printf('%04d-%02d', report_year, report_month), arrival_delay_rate
FROM monthly_trend
UNION ALL
SELECT unnest((SELECT list(filter_id) FROM dashboard_filters)), 'years', year_label || '|' || measure, rate
FROM yearly_comparison
