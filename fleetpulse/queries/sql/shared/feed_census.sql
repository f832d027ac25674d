WITH documents AS (
    SELECT *, j->>'type' AS kind
    FROM (
        SELECT 'docs' AS origin, partner, doc, {{parsed: doc}} AS j FROM docs
        UNION ALL
        SELECT 'users_meta', partner, doc, {{parsed: doc}} FROM users_meta
    )
), feeds(feed, origin) AS (
    VALUES ('tasks', 'docs'), ('invalid_records', 'docs'), ('purges', 'docs'), ('info', 'docs'),
           ('user-settings', 'docs'), ('feedback', 'users_meta'), ('telemetry', 'users_meta'),
           ('metrics', 'telemetry'), ('devices', 'devices'), ('submissions', 'submissions'),
           ('progress', 'progress')
), fed AS (
    SELECT 'tasks' AS feed, partner, doc AS content FROM documents
    WHERE origin = 'docs' AND kind = 'task'
      AND {{epoch_instant: j->>'authoredOn'}} >= TIMESTAMP '2023-12-02'
    UNION ALL
    SELECT 'invalid_records', partner, doc FROM documents
    WHERE origin = 'docs' AND kind = 'data_record' AND json_array_length(j, '$.errors') > 0
      AND {{epoch_instant: j->>'reported_date'}} >= TIMESTAMP '2023-12-03'
    UNION ALL
    SELECT 'purges', partner, doc FROM documents
    WHERE origin = 'docs' AND starts_with(j->>'_id', 'purgelog:')
      AND {{iso_instant: j->>'date'}} > TIMESTAMP '2023-12-02 12:00:00'
    UNION ALL
    SELECT feed, partner, doc FROM documents JOIN feeds USING (origin)
    WHERE feed = kind AND kind IN ('info', 'user-settings', 'feedback', 'telemetry')
    UNION ALL
    SELECT 'metrics', partner, to_json(t)::TEXT FROM telemetry t
    WHERE period_start >= DATE '2023-12-03'
      AND (metric LIKE 'replication:%' OR (metric LIKE 'enketo:%' AND metric LIKE '%:add:%'))
    UNION ALL
    SELECT 'devices', partner, to_json(t)::TEXT FROM devices t
    UNION ALL
    SELECT 'submissions', partner, to_json(t)::TEXT FROM submissions t
    UNION ALL
    SELECT 'progress', partner, to_json(t)::TEXT FROM progress t WHERE seq <> '0'
), counts AS (
    SELECT feed, partner, count(*) AS n_rows, count(DISTINCT content) AS n_distinct_rows
    FROM fed GROUP BY ALL
), sizes AS (
    SELECT origin, partner, count(*) AS high_water
    FROM (
        SELECT origin, partner FROM documents
        UNION ALL SELECT 'telemetry', partner FROM telemetry
        UNION ALL SELECT 'devices', partner FROM devices
        UNION ALL SELECT 'submissions', partner FROM submissions
        UNION ALL SELECT 'progress', partner FROM progress
    )
    GROUP BY ALL
)
SELECT feed, partner_name, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_distinct_rows, 0) AS n_distinct_rows, coalesce(high_water, 0) AS high_water
FROM (SELECT * FROM feeds, {{active}})
LEFT JOIN counts USING (feed, partner)
LEFT JOIN sizes USING (origin, partner)
