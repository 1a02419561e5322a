WITH staged AS (
    SELECT *, CASE
        WHEN dataset IN ('flights', 'rejected_flights') THEN 'flight_silver'
        WHEN dataset = 'enriched_flights' THEN 'enriched'
        WHEN dataset = 'carrier_summary' THEN 'carrier_gold'
        WHEN dataset IN (
            'month_summary', 'season_summary', 'airport_summary', 'route_summary', 'cancellation_summary',
            'airport_connectivity', 'airport_score', 'route_score'
        ) THEN 'analytics_gold'
    END AS stage
    FROM stored_objects
)
SELECT slot_id, coalesce(stage, 'flight_bronze') AS stage, count(*) AS files, sum(size_bytes)::BIGINT AS size_bytes,
    max(modified_at) AS last_modified_at
FROM staged
WHERE (dataset = 'source' AND NOT EXISTS (SELECT 1 FROM bronze_manifests WHERE file_uri = uri))
    OR (stage IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM run_records AS r WHERE r.slot_id = staged.slot_id AND r.stage = staged.stage
    ))
GROUP BY ALL
