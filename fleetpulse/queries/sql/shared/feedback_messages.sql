SELECT partner_name, j, coalesce(j->>'$.info.message', j->>'$.info') AS message
FROM {{active_users_meta}}
WHERE (j->>'type') = 'feedback'
