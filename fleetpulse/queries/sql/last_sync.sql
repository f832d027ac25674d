WITH logins AS (
    SELECT DISTINCT partner_name, j->>'contact_id' AS chw_id, j->>'name' AS chw_username
    FROM {{active_docs}} WHERE (j->>'type') = 'user-settings'
)
SELECT partner_name, chw_id, chw_username, last_sync,
       (DATE '2024-01-31' - last_sync)::INTEGER AS days_since_last_sync
FROM {{stream_last_sync}} JOIN logins USING (partner_name, chw_id)
