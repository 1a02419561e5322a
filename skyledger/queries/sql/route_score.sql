-- The score is rounded as a fraction of 128-bit integers: points over scale.
SELECT report_year, report_month, origin, destination, scheduled_flights, arrival_result_flights,
    1 - delayed_flights / results AS on_time_rate,
    1 - cancelled_flights / scheduled_flights AS completion_rate,
    smaller / peers AS volume_percentile,
    (100 * points // scale + (2 * (100 * points % scale) >= scale)::INTEGER) / 100 AS route_score
FROM (
    SELECT *, nullif(arrival_result_flights, 0)::HUGEINT AS results, results * scheduled_flights * peers AS scale,
        80 * scale - 45 * delayed_flights * (scale // results) - 35 * cancelled_flights * (scale // scheduled_flights)
            + 20 * smaller * (scale // peers) AS points
    FROM (
        SELECT *, rank() OVER (PARTITION BY report_year, report_month ORDER BY scheduled_flights) - 1 AS smaller,
            greatest(count(*) OVER (PARTITION BY report_year, report_month) - 1, 1) AS peers
        FROM route_summary
    )
)
