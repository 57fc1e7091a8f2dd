-- Ids in more than one row, with the number of different rows.
SELECT 'bronze_records' AS table_name, cveid AS cve_id, count(*) AS n_rows, count(DISTINCT b) AS n_variants
FROM bronze_records b WHERE cveid IS NOT NULL GROUP BY cveid HAVING count(*) > 1
UNION ALL
SELECT 'year_records', cve_id, count(*), count(DISTINCT y)
FROM year_records y WHERE cve_id IS NOT NULL GROUP BY cve_id HAVING count(*) > 1
