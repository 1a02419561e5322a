SELECT raw.* EXCLUDE (source_sha256), array_to_string(reasons, ',') AS rejection_reasons
FROM checked_records
WHERE len(reasons) > 0
