WITH chronic AS (
    SELECT struct_pack(reporting_airline, flight_number, origin, dest) AS service,
        make_date(report_year, report_month, 1) AS first_day, count(*) AS scheduled,
        count(*) FILTER (cancelled OR arr_delay >= 15) AS disrupted
    FROM accepted
    GROUP BY ALL
    HAVING scheduled >= 10 AND disrupted / scheduled > 0.5
), starts AS (
    SELECT service, first_day
    FROM chronic
    QUALIFY lag(first_day) OVER (PARTITION BY service ORDER BY first_day) IS DISTINCT FROM first_day - INTERVAL 1 MONTH
), streaks AS (
    SELECT c.service, year(s.first_day)::INTEGER AS first_year, month(s.first_day)::INTEGER AS first_month,
        count(*)::INTEGER AS streak_months, sum(scheduled)::BIGINT AS scheduled_flights,
        sum(disrupted)::BIGINT AS disrupted_flights
    FROM chronic AS c
    ASOF JOIN starts AS s ON c.service = s.service AND c.first_day >= s.first_day
    GROUP BY ALL
)
SELECT service.*, * EXCLUDE (service) FROM streaks
