-- Runs of an advisory's revisions at most an hour apart.
WITH marked AS (
    SELECT *, epoch_us(committed_at) - lag(epoch_us(committed_at))
        OVER (PARTITION BY cve_id ORDER BY committed_at, revision_id) > 3600e6 AS opens
    FROM (SELECT DISTINCT revision_id, cve_id, committed_at FROM advisory_revisions)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cve_id ORDER BY committed_at, revision_id) AS session
    FROM marked
)
SELECT cve_id, min(committed_at) AS session_start, max(committed_at) AS session_end, count(*) AS n_revisions
FROM numbered GROUP BY cve_id, session
