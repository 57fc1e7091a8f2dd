-- Days from publication to KEV listing per class of weakness.
WITH waits AS (
    SELECT coalesce(cwe_number, '') AS cwe_number,
        (cisa_kev_date - timezone('UTC', published_date)::DATE)::INTEGER AS days
    FROM (${current_records}) WHERE cisa_kev AND days IS NOT NULL
)
SELECT cwe_number, count(*) AS n_listed, count(*) FILTER (days <= 0) AS n_by_publication,
    count(*) FILTER (days <= 30) AS n_within_30,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days
FROM waits GROUP BY cwe_number
