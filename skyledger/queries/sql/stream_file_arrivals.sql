SELECT feed_id, report_year, report_month, count(*) AS files_seen,
    count(DISTINCT (file_name, sha256)) AS versions, versions > 1 AS conflict,
    first(sha256 ORDER BY delivered_at, file_id) AS first_sha256,
    min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM source_manifest
WHERE size_bytes > 0
GROUP BY feed_id, report_year, report_month
