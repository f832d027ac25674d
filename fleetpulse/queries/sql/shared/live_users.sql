SELECT run_id, url_id, listed->'doc' AS account
FROM (SELECT run_id, url_id, unnest({{elements: j->'rows'}}) AS listed FROM {{answers: 'users'}})
WHERE json_type(listed, '$.doc') = 'OBJECT' AND NOT {{truthy: listed->'$.doc.tombstone'}}
