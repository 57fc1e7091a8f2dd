-- Updates, triages and KEV listings dated on a day before the advisory's publication.
WITH current_records AS (${current_records}),
events AS (
    SELECT cve_id, published_date, 'updated' AS event, timezone('UTC', updated_date)::DATE AS event_day
    FROM current_records
    UNION ALL
    SELECT cve_id, published_date, 'triaged', timezone('UTC', ssvc_timestamp)::DATE FROM current_records
    UNION ALL
    SELECT cve_id, published_date, 'listed', cisa_kev_date FROM current_records
)
SELECT cve_id, timezone('UTC', published_date)::DATE AS published_day, event, event_day,
    (published_day - event_day)::INTEGER AS days_early
FROM events
WHERE event_day < published_day
