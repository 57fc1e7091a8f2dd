-- The digest of every successfully fetched advisory file.
SELECT file_path, left(file_path, 4)::INTEGER AS year, sha256(body) AS body_sha256
FROM advisory_files
WHERE regexp_full_match(file_path, '\d{4}/[^/]+/CVE-[^/]*\.json') AND http_status = 200 AND body IS NOT NULL
