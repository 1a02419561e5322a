SELECT feed_id, file.report_year, file.report_month, origin, dest AS destination,
    o.airport_name AS origin_airport_name, d.airport_name AS destination_airport_name,
    count(*) AS scheduled_flights,
    count(arr_delay) FILTER (NOT cancelled) AS arrival_result_flights,
    count(*) FILTER (NOT cancelled AND arr_delay >= 15) AS delayed_flights,
    count(*) FILTER (cancelled) AS cancelled_flights,
    avg((arr_delay >= 15)::INTEGER) FILTER (NOT cancelled) AS arrival_delay_rate,
    sha256 AS flight_source_sha256
FROM landed_files AS file
JOIN build_flight_silver_from_files USING (feed_id, report_year, report_month)
JOIN checked_file_rows ON raw.file_id = file.file_id
LEFT JOIN lookup AS o ON o.iata = origin
LEFT JOIN lookup AS d ON d.iata = dest
WHERE status = 'written' AND len(reasons) = 0
GROUP BY ALL
