SELECT report_year, origin, dest AS destination, count(*) AS approx_delayed_flights,
    (sum(count(*)) OVER (PARTITION BY report_year))::BIGINT AS all_delayed_flights
FROM accepted
WHERE arrival >= 15
GROUP BY report_year, origin, dest
QUALIFY 500 * approx_delayed_flights >= all_delayed_flights
