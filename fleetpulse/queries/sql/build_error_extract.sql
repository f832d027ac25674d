SELECT partner_name, j->>'_id' AS doc_id, j->>'type' AS doc_type,
       {{epoch_instant: j->>'reported_date'}}::DATE AS day,
       json_array_length(j, '$.errors')::BIGINT AS n_errors,
       coalesce(list_aggregate(j->>'$.errors[*].code', 'string_agg', ','), '') AS codes
FROM {{active_docs}}
WHERE json_array_length(j, '$.errors') > 0
