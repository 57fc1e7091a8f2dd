-- The stored triage decisions that differ from the rule.
WITH marked AS (
    SELECT *, (ssvc_automatable IS TRUE)::INTEGER + (lower(ssvc_technical_impact) = 'total' IS TRUE)::INTEGER AS marks
    FROM (${current_records}) WHERE ssvc_exploitation <> ''
)
SELECT cve_id, ssvc_decision AS old_decision,
    CASE lower(ssvc_exploitation)
        WHEN 'active' THEN ['Attend', 'Act', 'Act'][marks + 1]
        WHEN 'poc' THEN ['Track', 'Attend', 'Attend'][marks + 1]
        WHEN 'none' THEN ['Track', 'Track', 'Attend'][marks + 1]
        ELSE 'Unknown' END AS new_decision
FROM marked
WHERE old_decision IS DISTINCT FROM new_decision
