WITH layouts AS (
    SELECT file_id, list_transform(required, lambda name: list_position(fields, name)) AS positions
    FROM csv_lines
    JOIN header_names ON kind = 'flights' AND place = 1
    JOIN source_contract_check ON file_id = id AND status = 'ok'
), bound AS (
    SELECT file_id, list_transform(positions, lambda at_place: nullif(fields[at_place], '')) AS v
    FROM csv_lines
    JOIN layouts ON file_id = id
    WHERE kind = 'flights' AND place > 1 AND len(fields) > 0
)
SELECT file_id, report_year, report_month, v[1] AS source_year, v[2] AS source_month, v[3] AS day_of_month,
    v[4] AS day_of_week, v[5] AS flight_date, v[6] AS reporting_airline, v[7] AS dot_id, v[8] AS flight_number,
    v[9] AS origin_airport_id, v[10] AS origin, v[11] AS origin_city_name, v[12] AS origin_state,
    v[13] AS dest_airport_id, v[14] AS dest, v[15] AS dest_city_name, v[16] AS dest_state,
    v[17] AS crs_dep_time, v[18] AS dep_time_blk, v[19] AS dep_delay, v[20] AS dep_del15, v[21] AS arr_delay,
    v[22] AS arr_delay_minutes, v[23] AS arr_del15, v[24] AS cancelled, v[25] AS cancellation_code,
    v[26] AS diverted, v[27] AS flights, v[28] AS distance
FROM bound
JOIN flight_files USING (file_id)
