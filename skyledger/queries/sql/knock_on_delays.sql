WITH legs AS (
    SELECT reporting_airline, flight_number, flight_date, origin, dest,
        max(dep_delay) AS out_delay, max(arr_delay) AS in_delay,
        row_number() OVER (
            PARTITION BY reporting_airline, flight_number, flight_date ORDER BY scheduled_at, origin, dest
        ) AS place
    FROM accepted
    WHERE NOT cancelled AND scheduled_at IS NOT NULL
    GROUP BY reporting_airline, flight_number, flight_date, scheduled_at, origin, dest
)
SELECT reporting_airline, a.dest AS airport, count(*) AS connections,
    count(*) FILTER (a.in_delay >= 15) AS late_inbound,
    count(*) FILTER (a.in_delay >= 15 AND b.out_delay >= 15) AS knock_on,
    knock_on / nullif(late_inbound, 0) AS knock_on_rate,
    count(*) FILTER (a.in_delay < 15 AND b.out_delay >= 15) / nullif(connections - late_inbound, 0) AS baseline_rate
FROM legs AS a
JOIN legs AS b USING (reporting_airline, flight_number, flight_date)
WHERE b.place = a.place + 1 AND a.dest = b.origin AND a.in_delay IS NOT NULL AND b.out_delay IS NOT NULL
GROUP BY reporting_airline, a.dest
