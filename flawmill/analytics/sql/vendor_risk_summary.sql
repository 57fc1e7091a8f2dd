-- Advisories, severity, exploitation and products per vendor.
SELECT vendor_key, count(*) AS n_advisories, count(*) FILTER (score >= 9) AS n_critical,
    count(*) FILTER (cisa_kev) AS n_kev, count(*) FILTER (ssvc_decision = 'Act') AS n_act,
    len(list_distinct(flatten(list(product_keys)))) AS n_products, avg(score) AS mean_score,
    max(published_date) AS last_published
FROM (${current_records}) WHERE vendor_key IS NOT NULL GROUP BY vendor_key
