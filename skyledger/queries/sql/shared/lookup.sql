-- The accepted airports whose code no other accepted row holds.
SELECT iata, airport_name, country, latitude, longitude, tz_name
FROM checked_airports
WHERE len(reasons) = 0
QUALIFY count(*) OVER (PARTITION BY iata) = 1
