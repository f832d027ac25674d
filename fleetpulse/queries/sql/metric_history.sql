WITH readings AS (
    SELECT url_id, path, day, created, id, {{integer: j->>('$.' || path)}} AS value
    FROM {{history}},
         unnest(['sentinel.backlog', 'couchdb.main.doc_count', 'replication_limit.count',
                 'messaging.outgoing.state.failed']) AS watched(path)
    WHERE doctype = 'monitoring' AND created IS NOT NULL
),
closings AS (
    SELECT *, row_number() OVER (
        PARTITION BY url_id, path, day ORDER BY created DESC, id DESC) AS place
    FROM readings WHERE value IS NOT NULL
)
SELECT url_id, path, day, value,
       try_cast(value::HUGEINT - lag(value) OVER (PARTITION BY url_id, path ORDER BY day)
                AS BIGINT) AS change
FROM closings
WHERE place = 1
