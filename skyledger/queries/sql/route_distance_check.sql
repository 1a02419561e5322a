-- The angle between two airports comes from the straight line through the globe that joins them.
WITH points AS (
    SELECT iata, [
        cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
        sin(radians(latitude))
    ] AS point
    FROM lookup
), measured AS (
    SELECT origin, dest AS destination, distance,
        2 * 3958.8 * asin(least(list_distance(o.point, d.point) / 2, 1)) AS great_circle_miles
    FROM accepted
    JOIN points AS o ON o.iata = origin
    JOIN points AS d ON d.iata = dest
)
SELECT origin, destination, great_circle_miles, min(distance) AS min_distance_miles,
    max(distance) AS max_distance_miles, count(*) AS scheduled_flights,
    count(*) FILTER (abs(distance - great_circle_miles) > 25) AS suspect_flights
FROM measured
GROUP BY ALL
