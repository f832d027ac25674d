SELECT run_id, url_id, entry.name AS transition,
       {{truthy: entry.item}} AND NOT {{truthy: entry.item->'disable'}} AS enabled
FROM (
    SELECT run_id, url_id, unnest({{entries: config->'transitions'}}) AS entry
    FROM {{settings_documents}}
)
