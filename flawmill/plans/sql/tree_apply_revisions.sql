-- The fetched tree after each path's last usable revision.
WITH newest AS (
    SELECT * FROM advisory_revisions WHERE change_type = 'deleted' OR body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY committed_at DESC, revision_id DESC) = 1
), applied AS (
    SELECT n.* FROM newest n LEFT JOIN advisory_files f USING (file_path)
    WHERE f.http_status IS DISTINCT FROM 200 OR n.committed_at > f.fetched_at
)
SELECT file_path, revision_id, sha256(body) AS body_sha256 FROM applied WHERE change_type <> 'deleted'
UNION ALL
SELECT file_path, NULL, sha256(body) FROM advisory_files ANTI JOIN applied USING (file_path)
