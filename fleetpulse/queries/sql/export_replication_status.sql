SELECT partner_name, instance, period_start::VARCHAR AS period_start, COLUMNS('^replication_')
FROM {{replication_by_status}} JOIN {{instances}} USING (partner_name)
