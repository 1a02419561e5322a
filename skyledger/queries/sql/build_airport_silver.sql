SELECT feed_id, snapshot_id, sha256 AS source_sha256,
    if(distinct_iata_codes < accepted_rows, 'duplicate_codes', 'written') AS status,
    input_rows, accepted_rows, rejected_rows, distinct_iata_codes
FROM ingest_airport_files AS landed
JOIN (
    SELECT raw.snapshot_id, count(*) AS input_rows,
        count(*) FILTER (len(reasons) = 0) AS accepted_rows,
        count(*) FILTER (len(reasons) > 0) AS rejected_rows,
        count(DISTINCT iata) FILTER (len(reasons) = 0) AS distinct_iata_codes
    FROM checked_list_rows
    GROUP BY ALL
) USING (snapshot_id)
WHERE landed.status = 'ingested'
