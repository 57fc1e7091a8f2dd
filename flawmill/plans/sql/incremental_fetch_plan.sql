-- What to fetch, retry or drop after a fresh listing.
WITH listed AS (
    SELECT entry_path AS file_path, size_bytes, content_sha
    FROM tree_entries WHERE entry_path IN (SELECT file_path FROM (${file_manifest}))
)
SELECT file_path,
    CASE WHEN f.file_path IS NULL THEN 'fetch_new'
        WHEN http_status IS DISTINCT FROM 200 OR body IS NULL THEN 'retry'
        WHEN content_sha IS DISTINCT FROM sha1(body) THEN 'fetch_changed' END AS action,
    size_bytes
FROM listed LEFT JOIN advisory_files f USING (file_path)
WHERE action IS NOT NULL
UNION ALL
SELECT file_path, 'drop', NULL
FROM advisory_files ANTI JOIN listed USING (file_path)
WHERE regexp_full_match(file_path, '\d{4}/[^/]+/CVE-[^/]*\.json')
