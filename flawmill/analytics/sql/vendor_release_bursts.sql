-- Runs of two or more advisories of a vendor at most a day apart.
WITH marked AS (
    SELECT *, epoch_us(published_date) - lag(epoch_us(published_date))
        OVER (PARTITION BY vendor_key ORDER BY published_date, cve_id) > 86400e6 AS opens
    FROM (${current_records}) WHERE vendor_key IS NOT NULL AND published_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vendor_key ORDER BY published_date, cve_id) AS burst
    FROM marked
)
SELECT vendor_key, min(published_date) AS burst_start, max(published_date) AS burst_end, count(*) AS n_advisories,
    count(*) FILTER (cisa_kev) AS n_kev, max(score) AS max_score
FROM numbered GROUP BY vendor_key, burst HAVING count(*) > 1
