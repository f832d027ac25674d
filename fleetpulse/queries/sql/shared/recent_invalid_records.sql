SELECT partner_name, partner_short_name, j, {{epoch_instant: j->>'reported_date'}}::DATE AS day
FROM {{active_docs}}
WHERE (j->>'type') = 'data_record'
  AND json_array_length(j, '$.errors') > 0
  AND day >= DATE '2023-12-03'
