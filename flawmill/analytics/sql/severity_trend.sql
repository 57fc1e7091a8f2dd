-- New advisories per month and band, with trailing and running totals.
WITH banded AS (
    SELECT date_trunc('month', timezone('UTC', published_date)) AS month,
        CASE WHEN score IS NULL THEN 'UNSCORED' WHEN score >= 9 THEN 'CRITICAL' WHEN score >= 7 THEN 'HIGH'
            WHEN score >= 4 THEN 'MEDIUM' WHEN score > 0 THEN 'LOW' ELSE 'NONE' END AS band
    FROM (${current_records}) WHERE published_date IS NOT NULL
), grid AS (
    SELECT first_day, unnest(['UNSCORED', 'NONE', 'LOW', 'MEDIUM', 'HIGH', 'CRITICAL']) AS band
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS first_day FROM banded)
)
SELECT first_day::DATE AS month_start, band, count(*) FILTER (month = first_day) AS n_advisories,
    count(*) FILTER (month BETWEEN first_day - INTERVAL 11 MONTH AND first_day) AS n_trailing_12,
    count(*) FILTER (month <= first_day) AS n_cumulative
FROM grid LEFT JOIN banded USING (band) GROUP BY first_day, band
