-- The score is rounded as a fraction of 128-bit integers: points over scale.
WITH counted AS (
    SELECT report_year, report_month, airport, count(*) AS scheduled_flights, count(delay) AS delay_result_flights,
        count(DISTINCT bound_for) AS unique_destinations,
        count(*) FILTER (delay >= 15) AS late, count(*) FILTER (cancelled) AS called_off
    FROM (
        SELECT report_year, report_month, origin AS airport, dest AS bound_for, departure AS delay, cancelled
        FROM accepted
        UNION ALL
        SELECT report_year, report_month, dest, NULL, arrival, cancelled
        FROM accepted
    )
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY report_year, report_month ORDER BY unique_destinations) - 1 AS narrower,
        rank() OVER (PARTITION BY report_year, report_month ORDER BY scheduled_flights) - 1 AS smaller,
        greatest(count(*) OVER (PARTITION BY report_year, report_month) - 1, 1) AS peers
    FROM counted
), weighed AS (
    SELECT *, nullif(delay_result_flights, 0)::HUGEINT AS results, results * scheduled_flights * peers AS scale,
        65 * scale - 35 * late * (scale // results) - 30 * called_off * (scale // scheduled_flights)
            + (20 * narrower + 15 * smaller) * (scale // peers) AS points
    FROM ranked
)
SELECT report_year, report_month, airport, airport_name, latitude, longitude,
    scheduled_flights, delay_result_flights, unique_destinations,
    1 - late / results AS on_time_rate,
    1 - called_off / scheduled_flights AS completion_rate,
    narrower / peers AS connectivity_percentile,
    smaller / peers AS volume_percentile,
    (100 * points // scale + (2 * (100 * points % scale) >= scale)::INTEGER) / 100 AS airport_score
FROM weighed
LEFT JOIN lookup ON iata = airport
