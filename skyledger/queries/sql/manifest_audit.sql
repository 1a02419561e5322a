SELECT slot_id,
    CASE WHEN NOT coalesce(prefix(file_uri, folder_uri || '/'), false) THEN 'outside_folder'
        WHEN contains(file_uri[len(folder_uri) + 2:], '/')
            OR file_uri[len(folder_uri) + 2:] IS DISTINCT FROM source_file_name THEN 'name_mismatch'
        WHEN file_uri NOT IN (SELECT uri FROM stored_objects) THEN 'file_missing'
        ELSE 'ok'
    END AS status,
    file_uri
FROM bronze_manifests
UNION ALL
SELECT DISTINCT slot_id, 'manifest_missing', NULL FROM stored_objects ANTI JOIN bronze_manifests USING (slot_id)
