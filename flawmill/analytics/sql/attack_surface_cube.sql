-- Advisories and exploitation by attack surface, with all subtotals.
WITH cleaned AS (
    SELECT cisa_kev, score,
        CASE upper(trim(coalesce(attack_vector, ''), ' ')) WHEN '' THEN 'UNKNOWN'
            WHEN 'ADJACENT' THEN 'ADJACENT_NETWORK' ELSE upper(trim(attack_vector, ' ')) END AS av,
        coalesce(nullif(upper(trim(privileges_required, ' ')), ''), 'UNKNOWN') AS pr,
        coalesce(nullif(upper(trim(user_interaction, ' ')), ''), 'UNKNOWN') AS ui
    FROM (${current_records})
)
SELECT coalesce(av, 'all') AS attack_vector, coalesce(pr, 'all') AS privileges_required,
    coalesce(ui, 'all') AS user_interaction, count(*) AS n_advisories, count(*) FILTER (cisa_kev) AS n_kev,
    n_kev / n_advisories AS kev_share, avg(score) AS mean_score
FROM cleaned GROUP BY CUBE (av, pr, ui) HAVING count(*) > 0
