WITH grants AS (
    SELECT entry.name[12:] AS permission, {{integer: entry.item->>'$'}} AS holders
    FROM (SELECT unnest({{entries: j}}) AS entry FROM {{latest: 'analysis'}})
    WHERE starts_with(entry.name, 'permission.')
)
SELECT permission, try_cast(sum(holders) AS BIGINT) AS n_users, count(*) AS n_instances
FROM grants
WHERE holders IS NOT NULL
GROUP BY permission
