SELECT partner_name, j->>'_id' AS uuid, j->>'$.meta.user.name' AS username,
       {{written_date: j->>'$.meta.time'}} AS reported, j->>'$.meta.source' AS source,
       '<pre>' || coalesce(message, '') || '</pre>' AS detail
FROM {{feedback_messages}}
