SELECT partner_name, instance, day::VARCHAR AS reported, code, count
FROM {{invalid_doc_errors}} JOIN {{instances}} USING (partner_name)
