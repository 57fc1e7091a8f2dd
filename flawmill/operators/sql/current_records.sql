-- The newest row of each advisory, with its cleaned vendor, products and score.
SELECT *,
    count(*) OVER (PARTITION BY cve_id) AS n_rows,
    nullif(nullif(lower(trim(impacted_vendor, ' ')), ''), 'n/a') AS vendor_key,
    list_distinct([lower(trim(p, ' ')) FOR p IN coalesce(impacted_products, [])
        IF lower(trim(p, ' ')) NOT IN ('', 'n/a')]) AS product_keys,
    CASE WHEN base_score BETWEEN 0 AND 10 THEN base_score END AS score
FROM year_records
WHERE cve_id <> 'none'
QUALIFY row_number() OVER (
    PARTITION BY cve_id
    ORDER BY updated_date DESC, published_date DESC, cisa_kev DESC, cisa_kev_date DESC, cvss_version DESC,
        base_score DESC, base_severity DESC, attack_vector DESC, attack_complexity DESC, privileges_required DESC,
        user_interaction DESC, scope DESC, confidentiality_impact DESC, integrity_impact DESC,
        availability_impact DESC, ssvc_timestamp DESC, ssvc_exploitation DESC, ssvc_automatable DESC,
        ssvc_technical_impact DESC, ssvc_decision DESC, impacted_vendor DESC,
        -- A null inside a list must sort lowest too.
        [coalesce('+' || p, '') FOR p IN impacted_products] DESC,
        [coalesce('+' || v, '') FOR v IN vulnerable_versions] DESC,
        cwe_number DESC, cwe_description DESC
) = 1
