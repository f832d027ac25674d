SELECT partner_name, instance, day::VARCHAR AS reported, task,
       draft, ready, cancelled, completed, failed
FROM {{tasks_by_state}} JOIN {{instances}} USING (partner_name)
