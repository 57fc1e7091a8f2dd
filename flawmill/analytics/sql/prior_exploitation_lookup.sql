-- The vendor's other KEV listings before each advisory's day of publication.
WITH advisories AS (SELECT *, timezone('UTC', published_date)::DATE AS day FROM (${current_records}))
SELECT a.cve_id, a.vendor_key, count(o.cve_id) AS n_prior,
    count(*) FILTER (a.day - o.cisa_kev_date <= 365) AS n_prior_365, max(o.cisa_kev_date) AS last_kev_date
FROM advisories a
LEFT JOIN advisories o ON o.vendor_key = a.vendor_key AND o.cve_id <> a.cve_id AND o.cisa_kev AND o.cisa_kev_date < a.day
WHERE a.vendor_key IS NOT NULL AND a.day IS NOT NULL
GROUP BY ALL
