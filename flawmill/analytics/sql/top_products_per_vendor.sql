-- Each vendor's five products with the most advisories.
WITH products AS (
    SELECT vendor_key, product_key, count(*) AS n_advisories, count(*) FILTER (cisa_kev) AS n_kev,
        max(score) AS max_score
    FROM (SELECT *, unnest(product_keys) AS product_key FROM (${current_records}))
    WHERE vendor_key IS NOT NULL GROUP BY ALL
)
SELECT vendor_key,
    row_number() OVER (PARTITION BY vendor_key ORDER BY n_advisories DESC, n_kev DESC, product_key)::INTEGER AS place,
    product_key, n_advisories, n_kev, max_score
FROM products QUALIFY place <= 5
