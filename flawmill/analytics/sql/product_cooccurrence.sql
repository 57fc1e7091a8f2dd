-- Pairs of products with two or more advisories in common.
WITH mentions AS (SELECT cve_id, unnest(product_keys) AS product FROM (${current_records})),
counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS n FROM mentions)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT cve_id) FROM mentions) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.cve_id = b.cve_id AND a.product < b.product
GROUP BY a.product, b.product, a.n, b.n HAVING count(*) > 1
