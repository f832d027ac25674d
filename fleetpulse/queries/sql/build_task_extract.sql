SELECT partner_name, j->>'_id' AS doc_id,
       date_trunc('second', {{epoch_instant: j->>'authoredOn'}}) AS authored_at,
       authored_at::DATE AS day,
       j->>'$.emission.title' AS task, j->>'state' AS state, j->>'user' AS chw
FROM {{active_docs}}
WHERE (j->>'type') = 'task'
