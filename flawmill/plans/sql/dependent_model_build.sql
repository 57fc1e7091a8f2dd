-- Every occurrence of an id, and the occurrences of the watched one.
WITH all_ids AS (
    SELECT 'bronze' AS origin, cveid AS cve_id FROM bronze_records
    UNION ALL SELECT 'typed', cve_id FROM year_records
    UNION ALL VALUES ('literal', 'CVE-2024-10000001'), ('literal', NULL)
)
SELECT 'all_ids' AS model, * FROM all_ids
UNION ALL
SELECT 'watched_id', * FROM all_ids WHERE cve_id = 'CVE-2024-10000001'
