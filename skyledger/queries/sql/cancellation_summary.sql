SELECT *,
    (sum(cancelled_flights) OVER (PARTITION BY report_year, report_month))::BIGINT AS all_cancelled_flights,
    cancelled_flights / all_cancelled_flights AS cancellation_share
FROM (
    SELECT report_year, report_month, cause AS cancellation_code, count(*) AS cancelled_flights
    FROM accepted
    WHERE cancelled
    GROUP BY report_year, report_month, cause
)
