WITH allowed AS (
    SELECT DISTINCT r.*, {{parsed: body}} AS j
    FROM responses r JOIN urls ON urls.id = url_id AND enabled
    WHERE resource IN ('ping', 'monitoring')
       OR (resource = 'datasources' AND dashboard_client_id <> '')
       OR (resource IN ('settings', 'design_doc', 'forms') AND access_level > 1)
       OR (resource = 'users' AND access_level > 2)
)
SELECT run_id, url_id, resource,
       CASE WHEN error IS NOT NULL THEN 'no_answer'
            WHEN resource = 'ping' THEN 'ok'
            WHEN resource = 'monitoring' AND coalesce(http_status // 100, 0) <> 2 THEN 'http_error'
            WHEN resource = 'monitoring' AND content_type LIKE 'text/html%' THEN 'no_document'
            WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN resource = 'datasources' AND NOT {{truthy: j->'$.meta.success'}}
                THEN 'unsuccessful'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict <> 'ok' THEN NULL
            WHEN resource = 'datasources' THEN len({{elements: j->'$.data.datasources'}})
            WHEN resource IN ('users', 'forms') THEN len({{elements: j->'rows'}}) END AS n_items
FROM allowed
