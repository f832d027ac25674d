WITH analyses AS (
    SELECT *, lag(id) OVER (PARTITION BY url_id ORDER BY created, id) AS previous_id
    FROM {{history}}
    WHERE doctype = 'analysis' AND created IS NOT NULL AND json_type(j) = 'OBJECT'
),
fields AS (
    SELECT id, entry.name AS field, entry.item->>'$' AS shown
    FROM (SELECT id, unnest({{entries: j}}) AS entry FROM analyses)
),
earlier AS (SELECT a.id, field, shown FROM analyses a JOIN fields ON fields.id = a.previous_id)
SELECT id AS snapshot_id, url_id, created AS changed_at, field,
       earlier.shown AS old_value, fields.shown AS new_value
FROM fields FULL JOIN earlier USING (id, field) JOIN analyses USING (id)
WHERE previous_id IS NOT NULL AND earlier.shown IS DISTINCT FROM fields.shown
