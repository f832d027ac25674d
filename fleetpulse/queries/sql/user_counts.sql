WITH configured AS (SELECT * FROM {{settings_documents}} WHERE config IS NOT NULL),
live AS {{live_users}},
offline_roles AS (
    SELECT run_id, url_id, entry.name AS role
    FROM (SELECT run_id, url_id, unnest({{entries: config->'roles'}}) AS entry FROM configured)
    WHERE {{truthy: entry.item->'offline'}}
)
SELECT run_id, url_id, coalesce(u.n, 0) AS n_users, coalesce(r.n, 0) AS n_roles,
       coalesce(o.n, 0) AS n_offline_users
FROM configured
LEFT JOIN (SELECT run_id, url_id, count(*) AS n FROM live GROUP BY ALL) u USING (run_id, url_id)
LEFT JOIN (
    SELECT run_id, url_id, count(DISTINCT held->>'$') AS n
    FROM (SELECT *, unnest({{elements: account->'roles'}}) AS held FROM live)
    WHERE json_type(held) = 'VARCHAR'
    GROUP BY ALL
) r USING (run_id, url_id)
LEFT JOIN (
    SELECT run_id, url_id, count(DISTINCT user_id) AS n
    FROM {{role_members}} JOIN offline_roles USING (run_id, url_id, role)
    GROUP BY ALL
) o USING (run_id, url_id)
