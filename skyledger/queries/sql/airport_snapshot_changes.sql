WITH pairs AS (
    SELECT feed_id, snapshot_id,
        lag(snapshot_id) OVER (PARTITION BY feed_id ORDER BY retrieved_at, snapshot_id) AS previous_snapshot_id
    FROM airport_files
    WHERE snapshot_id IN (SELECT snapshot_id FROM scan_airports_csv)
    QUALIFY previous_snapshot_id IS NOT NULL
), listed AS (
    SELECT raw.snapshot_id AS id, iata, airport_name, country, latitude, longitude, tz_name
    FROM checked_list_rows
    WHERE len(reasons) = 0
    QUALIFY count(*) OVER (PARTITION BY id, iata) = 1
)
SELECT feed_id, snapshot_id, previous_snapshot_id, iata,
    CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    if(change = 'changed', concat_ws(',',
        if(o.airport_name IS DISTINCT FROM n.airport_name, 'airport_name', NULL),
        if(o.country IS DISTINCT FROM n.country, 'country', NULL),
        if(o.latitude IS DISTINCT FROM n.latitude, 'latitude', NULL),
        if(o.longitude IS DISTINCT FROM n.longitude, 'longitude', NULL),
        if(o.tz_name IS DISTINCT FROM n.tz_name, 'tz_name', NULL)
    ), NULL) AS changed_fields
FROM (SELECT * FROM pairs JOIN listed ON id = previous_snapshot_id) AS o
FULL JOIN (SELECT * FROM pairs JOIN listed ON id = snapshot_id) AS n
    USING (feed_id, snapshot_id, previous_snapshot_id, iata)
WHERE changed_fields IS DISTINCT FROM ''
