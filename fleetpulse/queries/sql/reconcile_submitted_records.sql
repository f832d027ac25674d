WITH documents AS (
    SELECT partner_name, j, j->>'type' AS kind FROM {{active_docs}}
), logins AS (
    SELECT DISTINCT partner_name, j->>'contact_id' AS chw, true AS has_login
    FROM documents WHERE kind = 'user-settings'
), traces AS (
    SELECT partner_name, j->>'_id' AS record_id, kind,
           {{epoch_instant: j->>'reported_date'}} AS reported
    FROM documents WHERE kind = 'data_record'
    UNION ALL BY NAME
    SELECT partner_name, j->>'doc_id' AS record_id, kind,
           {{iso_instant: j->>'latest_replication_date'}} AS synced
    FROM documents WHERE kind = 'info'
    UNION ALL BY NAME
    SELECT partner_name, uuid AS record_id, 'submission' AS kind, has_login
    FROM submissions JOIN {{active}} USING (partner) LEFT JOIN logins USING (partner_name, chw)
)
SELECT partner_name, record_id,
       count(*) FILTER (kind = 'data_record') AS n_records,
       count(*) FILTER (kind = 'info') AS n_infos,
       count(*) FILTER (kind = 'submission') AS n_submissions,
       count(has_login) > 0 AS has_login,
       date_trunc('second', min(reported)) AS reported_at,
       date_trunc('second', min(synced)) AS synced_at,
       date_diff('second', reported_at, synced_at) AS delay_seconds
FROM traces
WHERE record_id IS NOT NULL
GROUP BY partner_name, record_id
