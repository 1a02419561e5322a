SELECT DISTINCT origin, flight_date,
    count(*) OVER that_day AS scheduled_departures,
    count(*) FILTER (departure >= 15) OVER that_day AS delayed_departures,
    count(*) FILTER (cancelled) OVER that_day AS cancelled_departures,
    count(*) OVER that_week AS week_departures,
    avg((departure >= 15)::INTEGER) OVER that_week AS week_delay_rate,
    avg(cancelled::INTEGER) OVER that_week AS week_cancellation_rate
FROM accepted
WINDOW that_day AS (PARTITION BY origin, flight_date),
    that_week AS (PARTITION BY origin ORDER BY flight_date RANGE INTERVAL 6 DAYS PRECEDING)
