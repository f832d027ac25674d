SELECT partner_name, instance, day::VARCHAR AS reported, invalid_doc_count
FROM {{invalid_docs}} JOIN {{instances}} USING (partner_name)
