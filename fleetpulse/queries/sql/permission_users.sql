WITH configured AS (
    SELECT run_id, url_id, {{entries: config->'permissions'}} AS keyed,
           {{elements: config->'permissions'}} AS listed
    FROM {{settings_documents}}
),
grants AS (
    SELECT run_id, url_id, entry.name AS permission, entry.item AS roles
    FROM (SELECT run_id, url_id, unnest(keyed) AS entry FROM configured)
    UNION ALL
    SELECT run_id, url_id, item->>'name' AS permission, item->'roles'
    FROM (
        SELECT run_id, url_id, unnest(listed) AS item, generate_subscripts(listed, 1) AS place
        FROM configured
    )
    WHERE permission IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY run_id, url_id, permission)
),
holders AS (
    SELECT g.run_id, g.url_id, permission, count(DISTINCT user_id) AS n
    FROM (SELECT *, unnest({{elements: roles}}) AS granted FROM grants) g
    JOIN {{role_members}} m
      ON m.run_id = g.run_id AND m.url_id = g.url_id AND m.role = (granted->>'$')
    WHERE user_id <> '' AND json_type(granted) = 'VARCHAR'
    GROUP BY ALL
)
SELECT run_id, url_id, permission, coalesce(n, 0) AS n_users
FROM grants LEFT JOIN holders USING (run_id, url_id, permission)
