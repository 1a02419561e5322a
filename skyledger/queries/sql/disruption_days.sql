WITH days AS (
    SELECT origin AS airport, flight_date, count(*) AS scheduled_departures,
        count(*) FILTER (cancelled OR departure >= 15) AS disrupted_departures
    FROM accepted
    GROUP BY ALL
), rated AS (
    SELECT *, (
        SELECT (sum(other.disrupted_departures) + 1) / (sum(other.scheduled_departures) + 2)
        FROM days AS other
        WHERE other.airport = days.airport AND other.flight_date <> days.flight_date
    ) AS usual_rate
    FROM days
    WHERE scheduled_departures >= 10
), unusual AS (
    SELECT *, (disrupted_departures / scheduled_departures - usual_rate)
        / sqrt(usual_rate * (1 - usual_rate) / scheduled_departures) AS z_score
    FROM rated
    WHERE round(z_score, 9) >= 3
)
SELECT *, (SELECT count(*) FROM unusual AS other WHERE other.flight_date = unusual.flight_date) AS disrupted_airports
FROM unusual
