WITH compared AS (
    SELECT *, j->>'$.version.app' AS to_version,
           lag(j->>'$.version.app') OVER (PARTITION BY url_id ORDER BY created, id) AS from_version
    FROM {{history}}
    WHERE doctype = 'monitoring' AND created IS NOT NULL
      AND {{release: j->>'$.version.app'}} IS NOT NULL
)
SELECT compared.id AS snapshot_id, url_id, url, created AS upgraded_at, from_version, to_version
FROM compared JOIN urls ON urls.id = url_id
WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
  AND {{release: to_version}} > {{release: from_version}}
