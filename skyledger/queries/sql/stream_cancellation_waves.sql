WITH marked AS (
    SELECT origin, scheduled_at, cause,
        scheduled_at > lag(scheduled_at) OVER (PARTITION BY origin ORDER BY scheduled_at) + INTERVAL 6 HOURS
            AS starts_anew
    FROM accepted
    WHERE cancelled AND scheduled_at IS NOT NULL
)
SELECT origin, min(scheduled_at) AS wave_start, max(scheduled_at) AS wave_end, count(*) AS cancelled_flights,
    count(*) FILTER (cause = 'B') AS weather_cancellations
FROM (SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY origin ORDER BY scheduled_at) AS wave FROM marked)
GROUP BY origin, wave
