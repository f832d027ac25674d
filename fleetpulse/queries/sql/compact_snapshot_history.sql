WITH marked AS (
    SELECT *, doc IS DISTINCT FROM lag(doc) OVER series AS opens
    FROM snapshots WHERE created IS NOT NULL
    WINDOW series AS (PARTITION BY url_id, doctype ORDER BY created, id)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY url_id, doctype ORDER BY created, id) AS run
    FROM marked
), runs AS (
    SELECT url_id, doctype, run, doc, min(id) FILTER (opens) AS first_snapshot_id,
           min(created) AS valid_from, max(created) AS last_seen, count(*) AS n_snapshots
    FROM numbered GROUP BY ALL
)
SELECT first_snapshot_id, url_id, doctype, valid_from,
       lead(valid_from) OVER (PARTITION BY url_id, doctype ORDER BY run) AS valid_to,
       last_seen, n_snapshots, doc
FROM runs
UNION ALL
SELECT id, url_id, doctype, NULL, NULL, NULL, 1, doc FROM snapshots WHERE created IS NULL
