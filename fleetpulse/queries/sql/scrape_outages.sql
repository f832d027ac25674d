WITH ordered AS (
    SELECT *, count(*) FILTER (doctype <> 'error') OVER timeline AS successes_before,
           lead(created) OVER timeline AS next_created
    FROM {{history}}
    WHERE created IS NOT NULL
    WINDOW timeline AS (PARTITION BY url_id ORDER BY created, id)
)
SELECT first(id ORDER BY created, id) AS first_snapshot_id, url_id,
       min(created) AS started_at, max(created) AS last_error_at,
       last(next_created ORDER BY created, id) AS recovered_at,
       count(*) AS n_errors,
       first(j->>'status' ORDER BY created, id) AS first_status
FROM ordered
WHERE doctype = 'error'
GROUP BY url_id, successes_before
