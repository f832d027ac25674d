WITH readings AS (
    SELECT *, {{epoch_instant: j->>'$.date.current'}} AS clock, j->>'$.version.app' AS app
    FROM {{history}} WHERE doctype = 'monitoring'
)
SELECT url_id, coalesce(partner_name, url) AS partner_name, clock::DATE AS reported,
       CASE WHEN regexp_full_match(app, '\d+\.\d+\.\d+') AND {{release: app}} < [3, 12, 0] THEN NULL
            ELSE {{integer: j->>'$.sentinel.backlog'}} END AS sentinel_backlog
FROM readings JOIN urls ON urls.id = url_id
QUALIFY row_number() OVER (PARTITION BY url_id, clock::DATE ORDER BY clock, readings.id) = 1
