WITH revision AS (
    SELECT max(source_sha256) AS checksum FROM airport_reissues
    HAVING checksum IS NOT NULL AND checksum IS DISTINCT FROM (SELECT max(source_sha256) FROM airport_records)
), in_force AS (
    SELECT iata, airport_name, latitude, longitude FROM lookup WHERE NOT EXISTS (SELECT * FROM revision)
    UNION ALL
    SELECT iata, airport_name, latitude, longitude FROM checked_revised_airports
    WHERE len(reasons) = 0 AND EXISTS (SELECT * FROM revision)
    QUALIFY count(*) OVER (PARTITION BY iata) = 1
), described AS (
    SELECT *, if(collection_name = 'route_summary', keys ->> 'origin', keys ->> 'airport') AS here,
        if(collection_name = 'route_summary', keys ->> 'destination', NULL) AS there
    FROM served_documents
)
SELECT document_id, collection_name, report_year, report_month, flight_source_sha256,
    coalesce((SELECT checksum FROM revision), airport_source_sha256) AS airport_source_sha256,
    a.airport_name, a.latitude, a.longitude,
    b.airport_name AS destination_airport_name, b.latitude AS destination_latitude,
    b.longitude AS destination_longitude,
    (a.airport_name, a.latitude, a.longitude, b.airport_name, b.latitude, b.longitude) IS DISTINCT FROM
        (old_a.airport_name, old_a.latitude, old_a.longitude, old_b.airport_name, old_b.latitude, old_b.longitude)
        AS details_changed
FROM described
LEFT JOIN in_force AS a ON a.iata = here
LEFT JOIN in_force AS b ON b.iata = there
LEFT JOIN lookup AS old_a ON old_a.iata = here
LEFT JOIN lookup AS old_b ON old_b.iata = there
