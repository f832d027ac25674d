WITH infos AS (
    SELECT partner_name, j->>'doc_id' AS doc_id,
           {{written_date: j->>'latest_replication_date'}} AS synced_on
    FROM {{active_docs}} WHERE (j->>'type') = 'info'
)
SELECT partner_name, chw AS chw_id, max(synced_on) AS last_sync
FROM submissions JOIN infos ON partner_name = partner AND doc_id = uuid
WHERE chw IS NOT NULL AND synced_on IS NOT NULL
GROUP BY ALL
