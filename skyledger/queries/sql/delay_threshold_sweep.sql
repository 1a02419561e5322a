SELECT report_year, report_month, reporting_airline, threshold_minutes, count(*) AS arrival_result_flights,
    count(*) FILTER (arrival >= threshold_minutes) AS delayed_flights,
    delayed_flights / arrival_result_flights AS arrival_delay_rate,
    (rank() OVER (PARTITION BY report_year, report_month, threshold_minutes ORDER BY arrival_delay_rate))::INTEGER
        AS carrier_rank
FROM (SELECT *, unnest([5, 15, 30, 60, 120, 180]) AS threshold_minutes FROM accepted WHERE arrival IS NOT NULL)
GROUP BY report_year, report_month, reporting_airline, threshold_minutes
