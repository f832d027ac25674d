SELECT url_id, max(created) AS last_seen,
       last(if(doctype = 'error', j->>'status', 'ok') ORDER BY created, id) AS status,
       max(created) FILTER (doctype <> 'error') AS last_ok,
       count(*) FILTER (doctype = 'error') AS n_errors,
       last(j->>'$.version.app' ORDER BY created, id) FILTER (doctype = 'monitoring') AS app_version
FROM {{history}}
WHERE created IS NOT NULL
GROUP BY url_id
