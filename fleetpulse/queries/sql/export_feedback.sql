SELECT partner_name, instance, f.reported::VARCHAR AS reported, source, detail,
       count(*) AS source_count
FROM {{feedback_docs}} f JOIN {{instances}} USING (partner_name)
WHERE f.reported >= DATE '2023-11-03'
GROUP BY ALL
