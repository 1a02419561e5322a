SELECT *, coalesce(expected = actual, false) AS passed
FROM (
    SELECT slot_id, 'manifest_rows' AS check_name, source_rows AS expected, input_rows AS actual
    FROM bronze_manifests
    JOIN run_records USING (slot_id)
    WHERE stage = 'flight_silver'
    UNION ALL
    SELECT slot_id, 'silver_split', input_rows, output_rows + rejected_rows
    FROM run_records
    WHERE stage = 'flight_silver'
    UNION ALL
    SELECT slot_id, 'enriched_output', input_rows, output_rows FROM run_records WHERE stage = 'enriched'
    UNION ALL
    SELECT slot_id, split_part(taker.stage, '_', 1) || '_input', giver.output_rows, taker.input_rows
    FROM run_records AS giver
    JOIN run_records AS taker USING (slot_id)
    WHERE (giver.stage = 'flight_silver' AND taker.stage = 'enriched')
        OR (giver.stage = 'enriched' AND taker.stage IN ('carrier_gold', 'analytics_gold'))
)
