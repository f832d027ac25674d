SELECT partner_name, instance, daily.reported::VARCHAR AS reported, delta_of_doc AS delta_docs
FROM {{messaging_daily}} daily JOIN {{instances}} USING (partner_name)
WHERE daily.reported >= DATE '2023-11-03' AND delta_of_doc > 0
