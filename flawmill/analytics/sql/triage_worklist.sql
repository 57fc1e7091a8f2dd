-- Every advisory's place by urgency, overall and for its vendor.
WITH placed AS (
    SELECT cve_id, vendor_key, row_number() OVER (
        ORDER BY cisa_kev DESC, list_position(['Act', 'Attend', 'Track'], ssvc_decision) NULLS LAST,
            score DESC NULLS LAST, published_date DESC NULLS LAST, cve_id) AS place
    FROM (${current_records})
)
SELECT cve_id, place, vendor_key,
    CASE WHEN vendor_key IS NOT NULL THEN row_number() OVER (PARTITION BY vendor_key ORDER BY place) END AS vendor_place
FROM placed
