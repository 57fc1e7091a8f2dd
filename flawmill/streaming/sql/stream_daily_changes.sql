-- Revisions and advisories per day of commit and type of change.
SELECT timezone('UTC', committed_at)::DATE AS commit_day, change_type,
    count(DISTINCT revision_id) AS n_revisions, count(DISTINCT cve_id) AS n_advisories
FROM advisory_revisions GROUP BY ALL
