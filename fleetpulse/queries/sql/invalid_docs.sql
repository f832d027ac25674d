SELECT partner_name, partner_short_name, day, count(j->>'_id') AS invalid_doc_count
FROM {{recent_invalid_records}}
GROUP BY ALL
