SELECT DISTINCT run_id, url_id, held->>'$' AS role, account->>'_id' AS user_id
FROM (SELECT *, unnest({{elements: account->'roles'}}) AS held FROM {{live_users}})
WHERE json_type(held) = 'VARCHAR' AND user_id IS NOT NULL
