SELECT run_id, url_id,
       coalesce(json_type(config, '$.tasks.rules') = 'VARCHAR'
                AND contains(config->>'$.tasks.rules', '__esModule'), false) AS is_declarative,
       {{truthy: config->'$.purge.fn'}} AS purging_enabled,
       {{truthy: config->'$.uhc.visit_count'}} AS uhc_enabled
FROM {{settings_documents}}
WHERE config IS NOT NULL
