-- Every served document with its id, its keys as JSON and its lineage.
WITH monthly AS (
    SELECT 'month_summary' AS collection, to_json(struct_pack(report_month, report_year)) AS keys
    FROM month_summary
    UNION ALL
    SELECT 'carrier_summary', to_json(struct_pack(report_month, report_year, reporting_airline))
    FROM carrier_summary
    UNION ALL
    SELECT unnest(['airport_summary', 'airport_score']), to_json(struct_pack(airport, report_month, report_year))
    FROM airport_summary
    UNION ALL
    SELECT 'airport_connectivity', to_json(struct_pack(airport, report_month, report_year))
    FROM airport_connectivity
    UNION ALL
    SELECT unnest(['route_summary', 'route_score']),
        to_json(struct_pack(destination, origin, report_month, report_year))
    FROM route_summary
    UNION ALL
    SELECT 'cancellation_summary', to_json(struct_pack(cancellation_code, report_month, report_year))
    FROM cancellation_summary
), served AS (
    SELECT *, (keys ->> 'report_month')::INTEGER AS source_month FROM monthly
    UNION ALL
    SELECT 'season_summary', to_json(struct_pack(report_year, season)), max(report_month)
    FROM month_summary
    GROUP BY report_year, season
)
SELECT
    sha256(array_to_string(list_transform(
        regexp_extract_all('{"collection":"' || collection || '","keys":' || keys || '}', '\\u....|\\.|.'),
        lambda piece: CASE
            WHEN prefix(piece, '\u') THEN lower(piece)
            WHEN unicode(piece) < 127 THEN piece
            WHEN unicode(piece) < 65536 THEN printf('\u%04x', unicode(piece))
            ELSE printf('\u%04x\u%04x', 55232 + unicode(piece) // 1024, 56320 + unicode(piece) % 1024)
        END
    ), '')) AS document_id,
    collection AS collection_name, report_year, (keys ->> 'report_month')::INTEGER AS report_month,
    flight_source_sha256, airport_source_sha256, keys
FROM served
JOIN checksums AS c ON c.report_year = (keys ->> 'report_year')::INTEGER AND c.report_month = source_month
