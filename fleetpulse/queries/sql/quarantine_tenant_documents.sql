WITH tagged AS (
    SELECT 'docs' AS table_name, * FROM docs UNION ALL SELECT 'users_meta', * FROM users_meta
), opened AS (
    SELECT table_name, partner_name, doc, {{parsed: doc}} AS j
    FROM tagged JOIN {{active}} USING (partner)
), timed AS (
    SELECT *,
           CASE WHEN table_name = 'users_meta'
                THEN CASE WHEN (j->>'type') = 'feedback' THEN 'meta.time' END
                WHEN starts_with(j->>'_id', 'purgelog:') THEN 'date'
                WHEN (j->>'type') = 'task' THEN 'authoredOn'
                WHEN (j->>'type') = 'data_record' THEN 'reported_date'
                WHEN (j->>'type') = 'info' THEN 'latest_replication_date' END AS path,
           j->>('$.' || path) AS written
    FROM opened
), judged AS (
    SELECT table_name, partner_name, doc,
           CASE WHEN doc IS NULL THEN 'no_document'
                WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN (j->>'_id') IS NULL THEN 'no_id'
                WHEN path IS NULL THEN NULL
                WHEN path = 'latest_replication_date' AND written = 'unknown' THEN NULL
                WHEN written IS NULL THEN 'no_time'
                WHEN CASE WHEN path = 'date' THEN {{iso_instant: written}} IS NULL
                          WHEN path IN ('authoredOn', 'reported_date')
                          THEN {{epoch_instant: written}} IS NULL
                          ELSE {{written_date: written}} IS NULL END THEN 'bad_time' END AS reason
    FROM timed
)
SELECT *, count(*) AS n_rows FROM judged WHERE reason IS NOT NULL GROUP BY ALL
