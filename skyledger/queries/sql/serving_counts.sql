SELECT r.slot_id, output_rows AS expected_rows,
    count(*) FILTER (
        s.lineage.flight_source_sha256 = r.lineage.flight_source_sha256
        AND s.lineage.airport_source_sha256 = r.lineage.airport_source_sha256
    ) AS served_rows,
    count(s.slot_id) - served_rows AS stale_rows,
    coalesce(output_rows = served_rows, false) AS passed
FROM run_records AS r
LEFT JOIN served_carriers AS s ON s.slot_id = r.slot_id
WHERE stage = 'carrier_gold'
GROUP BY r.slot_id, output_rows
