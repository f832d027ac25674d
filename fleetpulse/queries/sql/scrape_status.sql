WITH assessed AS (
    SELECT run_id, url_id, p.error AS ping_error, m.http_status,
           coalesce(v.monitoring, 'no_answer') AS monitoring_verdict,
           coalesce(v.datasources, 'no_answer') AS datasources_verdict,
           CASE WHEN p.error IS NOT NULL THEN 'ping'
                WHEN monitoring_verdict NOT IN ('ok', 'no_document') THEN 'monitoring'
                WHEN dashboard_client_id <> '' AND datasources_verdict <> 'ok' THEN 'datasources'
                WHEN access_level > 2 AND u.j IS NULL THEN 'users'
                WHEN access_level > 1 AND s.j IS NULL THEN 'settings'
                WHEN access_level > 1 AND f.j IS NULL THEN 'forms'
                WHEN access_level > 1 AND s.config IS NULL THEN 'analysis' END AS failed_step
    FROM (SELECT DISTINCT run_id, url_id FROM responses)
    JOIN urls ON urls.id = url_id AND enabled
    LEFT JOIN (
        SELECT run_id, url_id,
               max(verdict) FILTER (resource = 'monitoring') AS monitoring,
               max(verdict) FILTER (resource = 'datasources') AS datasources
        FROM {{validate_responses}} GROUP BY ALL
    ) v USING (run_id, url_id)
    LEFT JOIN {{answers: 'ping'}} p USING (run_id, url_id)
    LEFT JOIN {{answers: 'monitoring'}} m USING (run_id, url_id)
    LEFT JOIN {{answers: 'users'}} u USING (run_id, url_id)
    LEFT JOIN {{answers: 'forms'}} f USING (run_id, url_id)
    LEFT JOIN {{settings_documents}} s USING (run_id, url_id)
)
SELECT run_id, url_id,
       CASE WHEN failed_step IS NULL THEN 'ok' WHEN failed_step = 'ping' THEN 'error'
            ELSE 'crash' END AS outcome,
       failed_step,
       CASE failed_step
           WHEN 'ping' THEN 'error: ' || ping_error
           WHEN 'monitoring' THEN if(
               monitoring_verdict = 'http_error',
               'crash: Error response: ' || coalesce(http_status::VARCHAR, 'null'),
               'crash: monitoring response unusable (' || monitoring_verdict || ')')
           WHEN 'datasources'
               THEN 'crash: data source listing unusable (' || datasources_verdict || ')'
           WHEN 'users' THEN 'crash: user listing unusable'
           WHEN 'settings' THEN 'crash: no settings document'
           WHEN 'forms' THEN 'crash: form listing unusable'
           WHEN 'analysis' THEN 'crash: settings hold no configuration'
           ELSE 'ok' END AS status
FROM assessed
