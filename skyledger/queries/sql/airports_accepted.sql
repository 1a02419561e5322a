SELECT airport_id, airport_name, city, country, iata, icao, latitude, longitude, altitude, utc_offset,
    dst, tz_name, facility_type, data_source
FROM checked_airports
WHERE len(reasons) = 0
