-- Pairs of products whose sets of three or more advisories overlap by half.
SELECT product_a, product_b, n_both / (n_a + n_b - n_both) AS similarity
FROM (${product_cooccurrence})
WHERE least(n_a, n_b) >= 3 AND similarity >= 0.5
