-- Raw flights with typed columns, the untouched row as raw, and the reasons for rejecting it.
SELECT *, list_filter([
    if(source_year IS NULL, 'invalid_year', NULL),
    if(source_year <> report_year, 'unexpected_year', NULL),
    if(source_month IS NULL, 'invalid_month', NULL),
    if(source_month <> report_month, 'unexpected_month', NULL),
    if(day_of_month IS NULL, 'invalid_day_of_month', NULL),
    if(day_of_week IS NULL, 'invalid_day_of_week', NULL),
    if(flight_date IS NULL, 'invalid_flight_date', NULL),
    if(trim(reporting_airline, ' ') <> '', NULL, 'missing_reporting_airline'),
    if(trim(origin, ' ') <> '', NULL, 'missing_origin'),
    if(trim(dest, ' ') <> '', NULL, 'missing_destination'),
    if(dot_id IS NULL, 'invalid_dot_id_reporting_airline', NULL),
    if(flight_number IS NULL, 'invalid_flight_number_reporting_airline', NULL),
    if(origin_airport_id IS NULL, 'invalid_originairportid', NULL),
    if(dest_airport_id IS NULL, 'invalid_destairportid', NULL),
    if(cancelled IS NULL, 'invalid_cancelled', NULL),
    if(diverted IS NULL, 'invalid_diverted', NULL),
    if(dep_delay IS NULL AND trim(raw.dep_delay, ' ') <> '', 'invalid_depdelay', NULL),
    if(dep_del15 IS NULL AND trim(raw.dep_del15, ' ') <> '', 'invalid_depdel15', NULL),
    if(arr_delay IS NULL AND trim(raw.arr_delay, ' ') <> '', 'invalid_arrdelay', NULL),
    if(arr_delay_minutes IS NULL AND trim(raw.arr_delay_minutes, ' ') <> '', 'invalid_arrdelayminutes', NULL),
    if(arr_del15 IS NULL AND trim(raw.arr_del15, ' ') <> '', 'invalid_arrdel15', NULL),
    if(flights > 0, NULL, 'invalid_flights'),
    if(distance >= 0, NULL, 'invalid_distance')
], lambda reason: reason IS NOT NULL) AS reasons
FROM (
    SELECT raw, report_year, report_month, reporting_airline, origin, origin_city_name, origin_state,
        dest, dest_city_name, dest_state, crs_dep_time, dep_time_blk, cancellation_code,
        try_cast(regexp_extract(
            COLUMNS('^(source_(year|month)|day_of_.*|dot_id|flight_number|.*_airport_id)$'),
            '^\s*([+-]?\d+)\s*$', 1) AS INTEGER),
        try_cast(array_to_string(regexp_extract_all(
            COLUMNS('^((dep|arr)_del.*|flights|distance)$'),
            '(?i)^\s*(?:[+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?[df]?|[+-]?inf(?:inity)?|nan)\s*$'
        ), '').regexp_replace('(?i)([\d.])[df]', '\1') AS DOUBLE),
        MAP {0e0: false, 1e0: true}[try_cast(regexp_extract(
            COLUMNS('^(cancelled|diverted)$'),
            '(?i)^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?)[df]?\s*$', 1) AS DOUBLE)],
        try_cast(CASE
            WHEN regexp_full_match(flight_date, '\s*\d{4}\s*') THEN regexp_extract(flight_date, '\S+') || '-1-1'
            WHEN regexp_full_match(flight_date, '\s*\d{4}-\d\d?\s*') THEN regexp_extract(flight_date, '\S+') || '-1'
            ELSE regexp_extract(flight_date, '(?s)^\s*(\d{4}-\d\d?-\d\d?)([ T].*|\s*)$', 1)
        END AS DATE) AS flight_date
    FROM unchecked AS raw
)
