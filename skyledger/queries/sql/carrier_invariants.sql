WITH judged AS (
    SELECT *, count(reporting_airline) OVER (PARTITION BY slot_id, reporting_airline) > 1 AS is_repeated,
        coalesce(trim(reporting_airline, ' '), '') = '' OR scheduled_flights <= 0
        OR operated_flights < 0 OR arrival_result_flights < 0 OR delayed_flights < 0 OR cancelled_flights < 0
        OR operated_flights + cancelled_flights <> scheduled_flights
        OR arrival_result_flights > operated_flights OR delayed_flights > arrival_result_flights
        OR cancellation_rate IS NULL OR cancellation_rate NOT BETWEEN 0 AND 1
        OR (arrival_result_flights = 0 AND coalesce(arrival_delay_rate, average_arrival_delay_minutes) IS NOT NULL)
        OR (arrival_result_flights > 0 AND (arrival_delay_rate IS NULL OR average_arrival_delay_minutes IS NULL
            OR arrival_delay_rate NOT BETWEEN 0 AND 1)) AS is_invalid
    FROM served_carriers
)
SELECT slot_id, count(judged.slot_id) AS carrier_rows, count(*) FILTER (is_invalid) AS invalid_rows,
    count(DISTINCT reporting_airline) FILTER (is_repeated) AS repeated_carriers,
    coalesce(sum(scheduled_flights), 0)::BIGINT AS scheduled_flights,
    input_rows AS expected_flights,
    carrier_rows > 0 AND invalid_rows = 0 AND repeated_carriers = 0
        AND coalesce(sum(judged.scheduled_flights), 0) IS NOT DISTINCT FROM input_rows AS passed
FROM judged
FULL JOIN (SELECT slot_id, input_rows FROM run_records WHERE stage = 'carrier_gold') USING (slot_id)
GROUP BY slot_id, input_rows
