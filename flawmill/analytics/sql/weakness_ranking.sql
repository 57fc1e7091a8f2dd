-- The yearly ranking of weakness classes, with the place in the year before.
WITH classes AS (
    SELECT year(timezone('UTC', published_date))::INTEGER AS year, cwe_number, count(*) AS n_advisories,
        avg(score) AS mean_score
    FROM (${current_records}) WHERE published_date IS NOT NULL AND cwe_number <> '' GROUP BY ALL
), ranked AS (
    SELECT year, cwe_number, n_advisories, n_advisories / sum(n_advisories) OVER (PARTITION BY year) AS share,
        mean_score, rank() OVER (PARTITION BY year ORDER BY n_advisories DESC)::INTEGER AS place
    FROM classes
)
SELECT r.*, p.place AS previous_place
FROM ranked r LEFT JOIN ranked p ON p.cwe_number = r.cwe_number AND p.year = r.year - 1
