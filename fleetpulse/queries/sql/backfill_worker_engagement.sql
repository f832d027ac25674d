WITH infos AS (
    SELECT DISTINCT partner_name AS partner, j->>'doc_id' AS uuid,
           {{written_date: j->>'latest_replication_date'}} AS synced_on
    FROM {{active_docs}} WHERE (j->>'type') = 'info'
), logins AS (
    SELECT DISTINCT partner_name AS partner, j->>'contact_id' AS chw
    FROM {{active_docs}} WHERE (j->>'type') = 'user-settings'
), syncs AS (
    SELECT DISTINCT partner, chw, synced_on
    FROM submissions JOIN infos USING (partner, uuid) JOIN logins USING (partner, chw)
), calendar AS (
    SELECT partner,
           unnest(range(DATE '2023-09-15', DATE '2024-02-01', INTERVAL 1 DAY))::DATE AS day
    FROM {{active}}
), gaps AS (
    SELECT partner, day, chw, day - max(synced_on) AS gap, min(synced_on) = day AS is_new,
           day - 1 - max(synced_on) FILTER (synced_on < day) AS gap_before
    FROM calendar JOIN syncs USING (partner)
    WHERE synced_on <= day
    GROUP BY partner, day, chw
)
SELECT partner AS partner_name, day,
       count(*) FILTER (gap < 30) AS n_active,
       count(*) FILTER (gap BETWEEN 30 AND 59) AS n_lapsed,
       count(*) FILTER (gap >= 60) AS n_lost,
       count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (gap = 0 AND gap_before >= 30) AS n_returned
FROM calendar LEFT JOIN gaps USING (partner, day)
GROUP BY ALL
