-- Raw airports with typed and trimmed columns, the untouched row as raw, and the reasons for rejecting it.
SELECT *, list_filter([
    if(airport_id > 0, NULL, 'invalid_airport_id'),
    if(airport_name <> '', NULL, 'missing_name'),
    if(iata <> '', NULL, 'missing_iata'),
    if(iata <> '' AND NOT regexp_full_match(iata, '[A-Z]{3}'), 'invalid_iata', NULL),
    if(trim(raw.latitude, ' ') <> '', if(latitude IS NULL, 'invalid_latitude', NULL), 'missing_latitude'),
    if(abs(latitude) > 90, 'latitude_out_of_range', NULL),
    if(trim(raw.longitude, ' ') <> '', if(longitude IS NULL, 'invalid_longitude', NULL), 'missing_longitude'),
    if(abs(longitude) > 180, 'longitude_out_of_range', NULL),
    if(altitude IS NULL AND trim(raw.altitude, ' ') <> '', 'invalid_altitude', NULL),
    if(utc_offset IS NULL AND trim(raw.utc_offset, ' ') <> '', 'invalid_timezone', NULL),
    if(lower(facility_type) = 'airport', NULL, 'invalid_type')
], lambda reason: reason IS NOT NULL) AS reasons
FROM (
    SELECT raw,
        trim(COLUMNS('^(.*_name|city|country|iata|icao|dst|facility_type|data_source)$'), ' '),
        try_cast(regexp_extract(COLUMNS('^(airport_id|altitude)$'), '^\s*([+-]?\d+)\s*$', 1) AS INTEGER),
        try_cast(array_to_string(regexp_extract_all(
            COLUMNS('^(latitude|longitude|utc_offset)$'),
            '(?i)^\s*(?:[+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?[df]?|[+-]?inf(?:inity)?|nan)\s*$'
        ), '').regexp_replace('(?i)([\d.])[df]', '\1') AS DOUBLE)
    FROM unchecked AS raw
)
