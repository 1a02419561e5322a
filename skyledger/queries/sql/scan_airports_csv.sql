SELECT id AS snapshot_id, v[1] AS airport_id, v[2] AS airport_name, v[3] AS city, v[4] AS country,
    v[5] AS iata, v[6] AS icao, v[7] AS latitude, v[8] AS longitude, v[9] AS altitude, v[10] AS utc_offset,
    v[11] AS dst, v[12] AS tz_name, v[13] AS facility_type, v[14] AS data_source
FROM (
    SELECT id, list_transform(fields, lambda field: nullif(field, '\N')) AS v
    FROM csv_lines
    WHERE kind = 'airports'
    QUALIFY bool_and(len(fields) = 14) OVER (PARTITION BY id)
)
