WITH meta AS (SELECT partner, {{parsed: doc}} AS j FROM users_meta),
documents AS (SELECT partner, {{parsed: doc}} AS j FROM docs)
SELECT 'duplicate_feedback' AS rule, partner AS partner_name, j->>'_id' AS key_value,
       count(*) AS n_rows
FROM meta WHERE (j->>'type') = 'feedback' AND (j->>'_id') IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_worker', partner, j->>'contact_id', count(*)
FROM documents WHERE (j->>'type') = 'user-settings' AND (j->>'contact_id') IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT j->>'name') > 1
UNION ALL
SELECT 'duplicate_snapshot_time', partner_name, epoch_us(created)::VARCHAR, count(*)
FROM snapshots JOIN urls ON urls.id = url_id
WHERE partner_name IS NOT NULL AND created IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'null_source', partner, NULL, count(*) FROM progress WHERE source IS NULL GROUP BY partner
UNION ALL
SELECT 'orphan_snapshot', NULL, url_id::VARCHAR, count(*)
FROM snapshots ANTI JOIN urls ON urls.id = url_id GROUP BY url_id
UNION ALL
SELECT 'orphan_url', partner_name, NULL, count(*)
FROM urls ANTI JOIN partners USING (partner_name)
WHERE partner_name IS NOT NULL GROUP BY partner_name
UNION ALL
SELECT 'orphan_checkpoint', partner_name, NULL, count(*)
FROM checkpoints ANTI JOIN partners USING (partner_name) GROUP BY partner_name
