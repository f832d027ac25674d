SELECT run_id, url_id, resource, j,
       CASE WHEN json_type(j, '$.app_settings') = 'OBJECT' THEN j->'app_settings'
            WHEN json_type(j, '$.settings') = 'OBJECT' THEN j->'settings' END AS config
FROM (
    SELECT * FROM {{answers: 'settings'}} WHERE NOT {{truthy: j->'error'}}
    UNION ALL
    SELECT * FROM {{answers: 'design_doc'}}
)
WHERE j IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, url_id ORDER BY resource = 'design_doc') = 1
