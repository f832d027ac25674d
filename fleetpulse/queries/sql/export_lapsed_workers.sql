SELECT partner_name, instance, chw_id, chw_username, last_sync::VARCHAR AS last_sync,
       days_since_last_sync
FROM {{lapsed_workers}} JOIN {{instances}} USING (partner_name)
