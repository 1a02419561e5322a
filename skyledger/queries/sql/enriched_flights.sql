SELECT f.*,
    o.airport_name AS origin_airport_name, o.country AS origin_airport_country,
    o.latitude AS origin_latitude, o.longitude AS origin_longitude, o.tz_name AS origin_tz_name,
    d.airport_name AS dest_airport_name, d.country AS dest_airport_country,
    d.latitude AS dest_latitude, d.longitude AS dest_longitude, d.tz_name AS dest_tz_name,
    o.iata IS NOT NULL AS origin_airport_matched, d.iata IS NOT NULL AS dest_airport_matched
FROM flights_accepted AS f
LEFT JOIN lookup AS o ON o.iata = f.origin
LEFT JOIN lookup AS d ON d.iata = f.dest
