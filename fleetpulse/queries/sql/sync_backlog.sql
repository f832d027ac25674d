WITH live AS (
    SELECT s.id, partner_name, day, unnest({{entries: j->'couchdb'}}) AS entry
    FROM {{history}} s JOIN urls ON urls.id = url_id
)
SELECT live.id AS snapshot_id, c.partner_name, c.created, c.source,
       try({{integer: entry.item->>'update_sequence'}} - c.seq) AS backlog
FROM checkpoints c
JOIN live ON live.partner_name = c.partner_name AND live.day = c.created
         AND entry.name = replace(replace(c.source, 'main-', ''), '-', '')
WHERE {{integer: entry.item->>'update_sequence'}} IS NOT NULL
