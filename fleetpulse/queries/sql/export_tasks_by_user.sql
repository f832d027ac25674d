SELECT partner_name, instance, chw, task, docs, cancelled, completed
FROM {{tasks_by_user}} JOIN {{instances}} USING (partner_name)
