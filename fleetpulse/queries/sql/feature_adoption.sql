WITH fields AS (
    SELECT url, unnest({{entries: j}}) AS entry
    FROM {{latest: 'analysis'}} JOIN urls ON urls.id = url_id
)
SELECT if(entry.name = 'countOfOutboundPushes', 'outbound_push', entry.name) AS feature,
       count(*) AS n_instances, string_agg(url, ',' ORDER BY url) AS instances
FROM fields
WHERE (entry.name = 'countOfOutboundPushes' AND {{integer: entry.item->>'$'}} > 0)
   OR (starts_with(entry.name, 'transitions.') AND (entry.item->>'$') = 'true')
GROUP BY feature
