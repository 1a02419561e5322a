WITH wanted AS (
    SELECT slot_id, source_sha256, airport_sha256, unnest(map_entries(MAP {
        'flight_silver': ['flights', 'rejected_flights'],
        'enriched': ['enriched_flights'],
        'carrier_gold': ['carrier_summary'],
        'analytics_gold': [
            'month_summary', 'season_summary', 'airport_summary', 'route_summary', 'cancellation_summary',
            'airport_connectivity', 'airport_score', 'route_score'
        ]
    })) AS outputs
    FROM bronze_manifests
), found AS (
    SELECT *, outputs.key AS stage, (
        SELECT count(DISTINCT dataset) FROM stored_objects AS o
        WHERE o.slot_id = wanted.slot_id AND list_contains(outputs.value, dataset)
    ) AS present
    FROM wanted
)
SELECT found.slot_id, found.stage,
    CASE WHEN r.slot_id IS NULL AND present = 0 THEN 'not_started'
        WHEN r.slot_id IS NULL THEN 'unrecorded'
        WHEN NOT coalesce(lineage.flight_source_sha256 = source_sha256, false) THEN 'other_source'
        WHEN found.stage <> 'flight_silver' AND NOT coalesce(lineage.airport_source_sha256 = airport_sha256, false)
            THEN 'other_source'
        WHEN present < len(outputs.value) THEN 'data_missing'
        ELSE 'complete'
    END AS state,
    CASE state WHEN 'not_started' THEN 'build' WHEN 'complete' THEN 'skip'
        WHEN 'unrecorded' THEN if(found.stage = 'flight_silver', 'build', 'fail') ELSE 'fail'
    END AS action,
    (len(outputs.value) - present)::INTEGER AS missing_datasets
FROM found
LEFT JOIN run_records AS r ON r.slot_id = found.slot_id AND r.stage = found.stage
