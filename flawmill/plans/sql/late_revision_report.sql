-- Repeated, late and overtaken revisions per day of arrival.
WITH revisions AS (
    SELECT revision_id, cve_id, committed_at, received_at, count(*) AS n_copies,
        (epoch_us(received_at) - epoch_us(committed_at)) / 1e6 AS delay
    FROM advisory_revisions GROUP BY 1, 2, 3, 4
), flagged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM revisions o
        WHERE o.cve_id = r.cve_id AND o.received_at < r.received_at
            AND (o.committed_at, o.revision_id) > (r.committed_at, r.revision_id)
    ) AS overtaken
    FROM revisions r
)
SELECT timezone('UTC', received_at)::DATE AS received_day, sum(n_copies)::BIGINT AS n_deliveries,
    count(*) AS n_revisions, count(*) FILTER (delay > 86400) AS n_late, count(*) FILTER (overtaken) AS n_overtaken,
    max(delay) AS max_delay_seconds
FROM flagged GROUP BY 1
