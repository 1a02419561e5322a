SELECT report_year, reporting_airline, count(*) AS arrival_result_flights,
    count(*) FILTER (arrival >= 15) AS delayed_flights, sum(usual) AS expected_delayed_flights,
    delayed_flights / nullif(expected_delayed_flights, 0) AS delay_ratio
FROM (
    SELECT report_year, reporting_airline, arrival,
        avg((arrival >= 15)::INTEGER) OVER (PARTITION BY report_year, report_month, origin, dest) AS usual
    FROM accepted
    WHERE arrival IS NOT NULL
)
GROUP BY report_year, reporting_airline
